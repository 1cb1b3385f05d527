"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest

from matchlake.llm.line_dedup import drop_near_duplicate_lines
from matchlake.llm.line_sketches import candidate_pairs
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    replace_words,
)


def brute_force(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    seen_word_sets, result = set(), []
    numerator, denominator = threshold.as_integer_ratio()
    for doc_id, text in sort_rows(set(rows)):
        kept_lines = []
        n_lines = 0
        lines = (text or "").split("\n")
        for line in lines:
            words = frozenset(line.encode().split())
            if not words or all(
                len(words & other) * denominator < len(words | other) * numerator
                for other in seen_word_sets
            ):
                kept_lines.append(line)
            n_lines += bool(words)
            seen_word_sets.add(words)
        result.append(
            (doc_id, "\n".join(kept_lines), n_lines, len(lines) - len(kept_lines))
        )
    return sort_rows(result)


def perturb_line(rng: Random, line: str) -> str:
    """Drop or add about 10% of the words, so that many pairs fall near the Jaccard similarity threshold."""
    words = [word for word in line.split() if rng.random() > 0.06]
    return " ".join([*words, random_text(rng, rng.randint(0, len(words) // 8 + 1))])


@pytest.mark.parametrize(
    "threshold, bucket_rows, counter_bits",
    [("0.8", None, 18), ("0.8", 8, 12), ("0.5", 40, 3)],
)
def test_deduplication_matches_brute_force(spark, threshold, bucket_rows, counter_bits):
    rng = Random(threshold)
    originals = [
        random_text(rng, num_words)
        for num_words in (1, 2, 4, 5, 9, 20, 60, 125, 135, 150, 540, 600, 2000)
    ]
    lines = [perturb_line(rng, line) for line in originals for _ in range(10)]
    lines += [random_text(rng, rng.randint(1, 7), vocabulary=9) for _ in range(200)]
    lines += [replace_words(originals[5], i % 20, i // 20) for i in range(200)] + [
        "the same line\r",
        "",
        " ",
    ] * 60
    rng.shuffle(lines)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (i * 7919 % 1009, "\n".join(lines[i : i + 5]))
            for i in range(0, len(lines), 5)
        ),
    ]
    result_df = drop_near_duplicate_lines(
        documents(spark, rows), float(threshold), counter_bits, bucket_rows
    )
    assert collect_sorted_rows(result_df) == brute_force(rows, Fraction(threshold))


def test_deduplicates_against_removed_lines_and_does_not_truncate_long_texts(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    long_line = " ".join(f"w{i}" for i in range(60_000))
    rows = [
        (1, f"a b c d\n{long_line}"),
        (2, "e d c b a\nb c d e f a\na b c"),
        (3, f"{long_line} more" + "\nx" * 50_000),
    ]
    assert collect_sorted_rows(
        drop_near_duplicate_lines(documents(spark, rows), counter_bits=16)
    ) == [
        (1, rows[0][1], 2, 0),
        (2, "a b c", 3, 2),
        (3, "x", 50_001, 50_000),
    ]


def test_candidate_pair_count_is_linear_for_large_bucket_of_similar_lines():
    count = 20_000
    shared_fields = {
        "bucket": 1,
        "size": 10,
        "place": 0,
        "bitmap": bytes(16),
        "probes": True,
        "indexed": True,
    }
    entries = pa.table(
        {
            "line": range(count),
            **{name: [value] * count for name, value in shared_fields.items()},
        }
    )
    pair_batches = candidate_pairs(
        iter(entries.to_batches(3000)), Fraction(4, 5), enough=1
    )
    assert sum(len(lines) for lines, *_ in pair_batches) == count - 1


def test_handles_empty_table(spark):
    assert (
        drop_near_duplicate_lines(documents(spark, []), counter_bits=12).collect() == []
    )
