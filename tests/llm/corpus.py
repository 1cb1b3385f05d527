"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "key row repeat copies fingerprint score label size seed words line kept spans vector id start".split()

# Null, empty and blank texts, a null id, a duplicate row, and a duplicate id with different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (None, "a text that has no id at all"),
    (9004, "a row that is given twice"),
    (9004, "a row that is given twice"),
    (9005, "one text under a shared id"),
    (9005, "quite another thing, same number"),
    (-7, "ÜBER İstanbul ΟΔΟΣ é 日本語 🙂 no break \x00 \x1c \x85 end"),
]


def random_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` alphabetic words, sampled uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def inject_toxic_words(rng: Random, text: str) -> str:
    """Replace about 5% of the words, and at least two, with synthetic toxic words."""
    words = text.split()
    for i in rng.sample(range(len(words)), max(2, len(words) // 20)):
        words[i] = rng.choice(["gronx", "snarfz"]) + rng.choice(["", "er", "ing"])
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with at most three partitions and an extra column for each of `CONFLICTING_COLUMNS`."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows in the same order as `tests.comparison.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
