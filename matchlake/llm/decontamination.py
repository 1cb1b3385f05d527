"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed is a mask such as 1111011 that hashes the words at its 1 positions and ignores those at
its 0 positions. Document seeds are joined with benchmark item seeds, and the context around each hit
is then verified word by word. Only Spark built-in functions are used.

Templated items share seeds, and pairing every hit with all of them would be quadratic. For these hot
seeds, both sides mask out every allowed combination of substituted words and join on the remaining words.
For the same reason, a hit references a class (the set of all items containing its passage) instead of each item.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.documents import select_keyed_rows, select_keyed_texts, text_or_empty
from matchlake.llm.tasks import broadcast_if_small
from matchlake.operators.joins import anti_join, lookup_join, semi_join, union_all
from matchlake.operators.skew import repartition_across_cores
from matchlake.sources.scratch import materialize, materialize_measured, release

# Words are lowercased runs of letters, marks and digits, so matching ignores case and punctuation.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of benchmark seeds to broadcast. Above this, the document seeds are shuffled.
MAX_BROADCAST_SEEDS = 4_000_000

# A seed with more distinct benchmark contexts than this is a hot seed. Affects the query plan, not the result.
CROWDED_SEED = 128

# Classes above this size are counted once per distinct class combination, not per document. The result is the same.
LARGE_CLASS_THRESHOLD = 16

_CLASS_COLUMNS = ("class_id", "class_size", "least_item")
_OVERLAP_COLUMNS = ("key", *_CLASS_COLUMNS, "first_word", "end_word", "substitutions")


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if `window` consecutive words match with at most `substitutions` mismatches.

    A shorter item is matched in full, with one fewer substitution allowed per missing word. An item
    shorter than the shortest mask is not evidence of a leak and never matches.
    The `masks` are validated to ensure that together they detect every matching window.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {replaced} are replaced."
                )

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))

    @property
    def full_masks(self) -> list[str]:
        """One mask per valid overlap length and combination of substituted positions."""
        return [
            "".join("0" if pos in replaced else "1" for pos in range(length))
            for length in range(self.window - self.lead, self.window + 1)
            for count in range(max(length - self.window + self.substitutions, 0) + 1)
            for replaced in combinations(range(length), count)
        ]


class Leaks(NamedTuple):
    """`matches` links documents to the item classes they overlap; `members` lists each `item_id` per `class_id`."""

    matches: DataFrame
    members: DataFrame


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Check every row of `docs`, including duplicates, against the `item_id` and `text` of `benchmark`.

    Returns `doc_id`, `contaminated`, the number of overlapping items `n_items`, their minimum
    `item_id`, the word range [`first_word`, `end_word`) covering all overlaps, and the minimum
    `substitutions` in any window. Use `find_leaked_items` to list all the items.
    Null and empty texts never match, on either side; rows with null ids are checked like any other.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    return (
        texts.select("key")
        .join(
            _aggregate_leaks_by_document(_find_leaks(texts, benchmark, rule)),
            "key",
            "left",
        )
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            "first_word",
            "end_word",
            "substitutions",
        )
    )


def find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Leaks:
    """Return all overlapping document-item pairs as two tables to be joined on `class_id`.

    `matches` has `doc_id`, `class_id`, `first_word`, `end_word` and `substitutions`; duplicate rows are reported once.
    An item can belong to several of the classes that a document matches.
    """
    matches, members = _find_leaks(
        select_keyed_texts(docs, id_column, text_column), benchmark, rule
    )
    return Leaks(
        matches.select(
            "key.doc_id", "class_id", "first_word", "end_word", "substitutions"
        ),
        members,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `build_contamination_report` does not flag, preserving duplicates and all columns."""
    search = _search_overlaps(
        select_keyed_texts(docs, id_column, text_column), benchmark, rule
    )
    leaked_keys, metrics = materialize_measured(
        search.overlaps.select("key").distinct(), leaks=F.count("*")
    )
    release(*search.stored)
    leaked_keys = broadcast_if_small(leaked_keys, metrics["leaks"])
    return (
        select_keyed_rows(docs, id_column, text_column)
        .join(leaked_keys, "key", "left_anti")
        .select("row.*")
    )


class _OverlapSearchResult(NamedTuple):
    """All `overlaps`, the (passage items, classes) `indexes` searched, and the `stored` intermediates both depend on."""

    overlaps: DataFrame
    indexes: list[tuple[DataFrame, DataFrame]]
    stored: list[DataFrame]


def _find_leaks(texts: DataFrame, benchmark: DataFrame, rule: OverlapRule) -> Leaks:
    """Return one match per document `key` and overlapping class, along with the class members."""
    search = _search_overlaps(texts, benchmark, rule)
    matches = materialize(
        search.overlaps.groupBy("key", *_CLASS_COLUMNS).agg(*_overlap_aggregates())
    )
    members = materialize(
        union_all(
            _get_class_members(*index, matches) for index in search.indexes
        ).distinct()
    )
    release(*search.stored)
    return Leaks(matches, members)


def _aggregate_leaks_by_document(leaks: Leaks) -> DataFrame:
    """Aggregate matches to one row per contaminated document `key`.

    `n_items` counts the items in the document's `combination` of large classes, plus those only in its small classes.
    """
    is_large = F.col("class_size") > LARGE_CLASS_THRESHOLD
    docs = materialize(
        leaks.matches.groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.when(is_large, F.col("class_id")))).alias(
                "large"
            ),
            F.collect_set(F.when(~is_large, F.col("class_id"))).alias("small"),
            F.min("least_item").alias("item_id"),
            *_overlap_aggregates(),
        )
        .withColumn("combination", F.sha2(F.array_join("large", " "), 256))
    )

    def expand_to_items(
        rows: DataFrame, classes_column: str, *group_columns: str
    ) -> DataFrame:
        class_ids = rows.select(
            *group_columns, F.explode(classes_column).alias("class_id")
        ).distinct()
        return (
            class_ids.join(leaks.members, "class_id")
            .select(*group_columns, "item_id")
            .distinct()
        )

    large_class_items = expand_to_items(docs, "large", "combination")
    extra_items = anti_join(
        expand_to_items(docs, "small", "key", "combination"), large_class_items
    )
    summary, metrics = materialize_measured(
        lookup_join(
            docs,
            large_class_items.groupBy("combination").agg(F.count("*").alias("shared")),
            ["combination"],
        )
        .join(
            extra_items.groupBy("key").agg(F.count("*").alias("added")), "key", "left"
        )
        .withColumn("n_items", F.zeroifnull("shared") + F.zeroifnull("added"))
        .select("key", "n_items", "item_id", "first_word", "end_word", "substitutions"),
        leaks=F.count("*"),
    )
    release(docs, *leaks)
    return broadcast_if_small(summary, metrics["leaks"])


def _overlap_aggregates() -> list[Column]:
    first_word, min_substitutions = (
        F.min(name).alias(name) for name in ("first_word", "substitutions")
    )
    return [first_word, F.max("end_word").alias("end_word"), min_substitutions]


def _assign_passage_classes(passage_items: DataFrame) -> DataFrame:
    """Assign each passage a class, given distinct (passage, `item_id`) rows. The class id is a hash of the item set."""
    hash_parts = (
        F.lpad(F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "item_id"))), 16, "0")
        for salt in range(2)
    )
    return passage_items.groupBy(*passage_items.drop("item_id").columns).agg(
        F.concat(*hash_parts).alias("class_id"),
        F.count("*").alias("class_size"),
        F.min("item_id").alias("least_item"),
    )


def _get_class_members(
    passage_items: DataFrame, classes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the items of each matched class. All its passages have the same items, so one passage is enough."""
    representatives = semi_join(classes, matches.select("class_id")).dropDuplicates(
        ["class_id"]
    )
    return passage_items.join(
        representatives, passage_items.drop("item_id").columns
    ).select("class_id", "item_id")


def _search_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> _OverlapSearchResult:
    items = _with_seeds(
        benchmark.select("item_id", _padded_words(text_or_empty("text"), rule)), rule
    )
    length = F.least(F.size("words") - rule.lead - rule.window, F.lit(rule.window))
    passage_items = items.select(
        "seed", _seed_context(rule).alias("expected"), length.alias("length"), "item_id"
    ).distinct()
    passages, metrics = materialize_measured(
        _assign_passage_classes(passage_items), seeds=F.count("*")
    )

    # Carry only positions through the seed join, so the words are not shuffled even if the seeds are.
    seeds = _with_seeds(
        texts.select("key", _padded_words(F.col("text"), rule)), rule
    ).select("key", "at", "seed")
    hits, hit_metrics = materialize_measured(
        seeds.join(
            broadcast_if_small(
                passages.select("seed"), metrics["seeds"], MAX_BROADCAST_SEEDS
            ),
            "seed",
            "left_semi",
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "seed")).alias("hits")),
        hits=F.sum(F.size("hits")),
    )
    hit_contexts = (
        texts.join(broadcast_if_small(hits, hit_metrics["hits"] or 0), "key")
        .select("key", "hits", _padded_words(F.col("text"), rule))
        .select("key", "words", F.inline("hits"))
        .select("key", "at", "seed", _seed_context(rule).alias("seen"))
    )
    hot_seeds, metrics = materialize_measured(
        passages.groupBy("seed").count().where(F.col("count") > CROWDED_SEED),
        seeds=F.count("*"),
        passages=F.sum("count"),
    )
    hot_seed_lookup = broadcast_if_small(hot_seeds, metrics["seeds"])
    overlaps = _verified(
        hit_contexts.join(passages.join(hot_seed_lookup, "seed", "left_anti"), "seed"),
        rule,
    )
    indexes = [(passage_items, passages)]
    if metrics["seeds"]:
        hot_hits, hot_items = (
            df.join(hot_seed_lookup, "seed", "left_semi")
            for df in (hit_contexts, passage_items)
        )
        masked_windows = _build_masked_windows(
            hot_items, "expected", rule, "item_id", "length"
        ).where(F.length("mask") == F.col("length"))
        masked_windows = masked_windows.select("outline", "item_id").distinct()
        window_classes = _assign_passage_classes(masked_windows)
        overlaps = overlaps.unionByName(
            _verify_hot_seed_hits(hot_hits, window_classes, metrics["passages"], rule)
        )
        indexes.append((masked_windows, window_classes))
    return _OverlapSearchResult(overlaps, indexes, [passages, hits, hot_seeds])


def _padded_words(text: Column, rule: OverlapRule) -> Column:
    """Tokenize the text and pad both ends with empty strings, so every seed context has the same length."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return F.concat(
        F.array_repeat(F.lit(""), rule.lead),
        words,
        F.array_repeat(F.lit(""), rule.window),
    ).alias("words")


def _with_seeds(rows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode to one `seed` per mask and word position `at`. Seeds that extend into the padding fail verification."""
    last_pos = F.size("words") - 2 * rule.window
    positions = rows.select(
        "*",
        F.explode(F.when(last_pos >= 0, F.sequence(F.lit(0), last_pos))).alias("at"),
    )

    def hash_seed(mask: str) -> Column:
        seed_words = (
            F.get("words", F.col("at") + (rule.lead + offset))
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return F.xxhash64(F.lit(int(mask, 2)), *seed_words)

    return positions.select(
        "*", F.explode(F.array(*map(hash_seed, rule.masks))).alias("seed")
    )


def _seed_context(rule: OverlapRule) -> Column:
    return F.slice("words", F.col("at") + 1, rule.lead + rule.window)


def _verified(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each hit where `seen` matches `expected` within the substitution limit."""

    def mismatch_cost(actual: Column, expected: Column) -> Column:
        return F.when((actual == "") | (expected == ""), rule.window).otherwise(
            (actual != expected).cast("int")
        )

    def sum_window_costs(shift: Column) -> Column:
        return F.aggregate(
            F.slice("costs", shift + 1, F.col("length")),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    window_costs = F.transform(F.sequence(F.lit(0), F.lit(rule.lead)), sum_window_costs)
    first_word = F.col("at") + F.col("shift") - rule.lead
    return (
        hits.select(
            "key",
            *_CLASS_COLUMNS,
            "at",
            "length",
            F.zip_with("seen", "expected", mismatch_cost).alias("costs"),
        )
        .select(
            "key",
            *_CLASS_COLUMNS,
            "at",
            "length",
            F.posexplode(window_costs).alias("shift", "substitutions"),
        )
        .where(
            F.col("substitutions")
            <= F.greatest(F.col("length") - rule.window + rule.substitutions, F.lit(0))
        )
        .withColumns(
            {"first_word": first_word, "end_word": first_word + F.col("length")}
        )
        .select(*_OVERLAP_COLUMNS)
    )


def _build_masked_windows(
    rows: DataFrame, context_column: str, rule: OverlapRule, *keep_columns: Column | str
) -> DataFrame:
    """Apply each full mask to each distinct window, replacing the ignored words with empty strings."""
    shift = F.explode(F.sequence(F.lit(0), F.lit(rule.lead)))
    window_words = F.slice(context_column, F.col("shift") + 1, rule.window).alias(
        "window"
    )
    masked_words = F.zip_with(
        "window",
        F.split("mask", ""),
        lambda word, bit: F.when(bit == "1", word).otherwise(""),
    )
    return (
        repartition_across_cores(
            rows.withColumn("shift", shift)
            .select(*keep_columns, window_words)
            .distinct()
        )
        .withColumn("mask", F.explode(F.lit(rule.full_masks)))
        .withColumn("window", F.slice("window", 1, F.length("mask")))
        .where(~F.array_contains("window", ""))
        .withColumn("outline", F.array_join(masked_words, " "))
    )


def _verify_hot_seed_hits(
    hits: DataFrame, window_classes: DataFrame, n_passages: int, rule: OverlapRule
) -> DataFrame:
    """Like `_verified`, but join on masked windows, so a hit costs the same however many passages share its seed."""
    max_windows = n_passages * (rule.lead + 1) * len(rule.full_masks)
    hashes = broadcast_if_small(
        window_classes.select(F.xxhash64("outline").alias("hash")),
        max_windows,
        MAX_BROADCAST_SEEDS,
    )
    doc_windows = _build_masked_windows(
        hits,
        "seen",
        rule,
        "key",
        (F.col("at") + F.col("shift") - rule.lead).alias("first_word"),
    )
    return (
        lookup_join(
            doc_windows.join(
                hashes, F.xxhash64("outline") == F.col("hash"), "left_semi"
            ),
            window_classes,
            ["outline"],
            "inner",
        )
        .withColumn("end_word", F.col("first_word") + F.length("mask"))
        .withColumn("substitutions", F.regexp_count("mask", F.lit("0")))
        .select(*_OVERLAP_COLUMNS)
    )
