"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008). Words are ordered by corpus
frequency, and lines are compared only within the buckets of their rarest words. Length, positional and
bitmap filters prune pairs that cannot be similar, and Jaccard similarity is verified on the words.

One earlier match is enough to remove a line, which avoids all-pairs comparison within groups of similar
lines. Lines with equal word sets are deduplicated first. Each remaining line is then verified against its
best candidate, and only lines that are still unmatched are compared with all their candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm import line_sketches as sketches
from matchlake.llm.counters import count_hashes
from matchlake.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_key,
    select_keyed_texts,
    split_words,
)
from matchlake.llm.tasks import (
    broadcast_if_small,
    map_batches,
    map_partitions,
    short_lived_shuffles,
)
from matchlake.operators.skew import get_shuffle_task_count
from matchlake.sources.scratch import (
    materialize,
    materialize_measured,
    new_path,
    release,
    workspace,
)

# By default, a bucket is split when it exceeds half a task's share of all entries, clamped to these bounds.
BUCKET_ROW_LIMITS = (1_000, 500_000)

# Candidates recorded per line and bucket in the first pass. Lines that need more get a second pass.
INITIAL_CANDIDATE_LIMIT = 4


def drop_near_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = 22,
    bucket_rows: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of `threshold` or more with any earlier line.

    Lines are split on line feeds and ordered by document id (nulls first), then by position. An earlier
    line counts even if it is itself removed. Words are split on ASCII whitespace and are case-sensitive.
    Returns `doc_id`, the remaining `text`, `n_lines` and `n_removed`.

    Blank lines are always kept and are not counted. Null text becomes an empty string. Rows with equal
    id and text are deduplicated; other rows that share an id are ordered by a hash of their text.
    Word frequencies use `2 ** counter_bits` counters, and buckets with more than `bucket_rows` lines are split;
    both settings affect only performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, id_column, text_column)
    kept_lines_path = new_path(spark, "kept-lines")
    with short_lived_shuffles(spark), workspace(spark, "line-index"):
        index = _LineIndex.build(
            texts,
            Fraction(threshold).limit_denominator(10_000),
            1 << counter_bits,
            bucket_rows,
        )
        unique_lines = index.lines.join(index.later_matches(), "line", "left_anti")
        kept_lines = unique_lines.groupBy("key").agg(
            F.collect_list("line_no").alias("kept")
        )
        kept_lines.write.parquet(kept_lines_path)
    kept_lines = spark.read.schema(kept_lines.schema).parquet(kept_lines_path)

    blank_line_nos = F.array_compact(
        F.transform(
            "lines", lambda line, line_no: F.when(~line.rlike(WORD_PATTERN), line_no)
        )
    )
    output_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda line_no: F.get("lines", line_no)
    )
    n_lines = (F.size("lines") - F.size("blank")).cast("bigint")
    return (
        deduplicate_by_key(texts, F.lit(0))
        .join(kept_lines, "key", "left")
        .select(
            "key",
            _split_lines("text").alias("lines"),
            F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
        )
        .withColumn("blank", blank_line_nos)
        .select(
            "key.doc_id",
            F.array_join(output_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size("kept")).alias("n_removed"),
        )
    )


@dataclass(frozen=True)
class _LineIndex:
    """Index of the first line per word set, with `line` ids in corpus order. `crowded` lists words with hot buckets."""

    texts: DataFrame
    threshold: Fraction
    lines: DataFrame
    crowded: DataFrame
    n_crowded: int

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        threshold: Fraction,
        n_counters: int,
        bucket_rows: int | None,
    ) -> _LineIndex:
        spark = texts.sparkSession
        binary_texts = texts.select("key", F.col("text").cast("binary"))
        counts = count_hashes(
            binary_texts.select("text"),
            lambda batch: sketches.counter_index(
                sketches.hash_words(batch["text"]).hashes, n_counters
            ),
            n_counters,
        )
        half_task_rows = int(
            int(counts.sum()) * (1 - threshold) / (2 * get_shuffle_task_count(spark))
        )
        bucket_rows = bucket_rows or min(
            max(half_task_rows, BUCKET_ROW_LIMITS[0]), BUCKET_ROW_LIMITS[1]
        )
        levels = spark.sparkContext.broadcast(sketches.frequency_level(counts))
        common_level = sketches.frequency_level(bucket_rows)

        sketched_lines = map_batches(
            binary_texts,
            lambda batch: sketches.sketch_lines(
                batch, levels.value, common_level, threshold
            ),
            sketches.SKETCH_SCHEMA,
        )
        corpus_order = ["key.doc_id", "key.text_hash", "line_no"]
        row_number = F.row_number().over(
            Window.partitionBy("set_low", "set_high").orderBy(*corpus_order)
        )
        lines = materialize(
            sketched_lines.withColumn("repeat", row_number)
            .where("repeat = 1")
            .drop("repeat", "set_low", "set_high")
            .repartitionByRange(*corpus_order)
            .sortWithinPartitions(*corpus_order)
            .withColumn("line", F.monotonically_increasing_id())
        )
        slice_counts = (
            _find_common_words(lines)
            .groupBy("word")
            .agg(F.ceil(F.count("*") / bucket_rows).alias("slices"))
        )
        hot_words, metrics = materialize_measured(
            slice_counts.where("slices > 1"), words=F.count("*")
        )
        return cls(texts, threshold, lines, hot_words, metrics["words"])

    def later_matches(self) -> DataFrame:
        """Return every `line` that is a near duplicate of an earlier one."""
        salt = F.pmod(F.xxhash64("line"), F.col("slices"))
        entries = self._entries(self.lines).withColumn("slice", salt)
        candidates = self._candidates(
            _assign_buckets(entries, probes=True, indexed=True), INITIAL_CANDIDATE_LIMIT
        )
        partners_by_distance = F.sort_array(
            F.collect_set(F.struct("distance", "partner"))
        )["partner"]
        ranked_candidates = materialize(
            candidates.groupBy("line").agg(
                partners_by_distance.alias("partners"),
                F.bool_or("cut_short").alias("cut_short"),
            )
        )
        matched = self._similar(
            ranked_candidates.select("line", F.get("partners", 0).alias("partner"))
        )

        # Verify the remaining candidates of unmatched lines, and search again where a bucket was only partly scanned.
        unmatched = ranked_candidates.join(matched, "line", "left_anti")
        remaining_pairs = unmatched.select(
            "line",
            F.explode(F.slice("partners", 2, F.size("partners"))).alias("partner"),
        )
        hot_entries = _find_common_words(self.lines).join(
            broadcast_if_small(self.crowded, self.n_crowded), "word", "left_semi"
        )
        unresolved = (
            ranked_candidates.where("cut_short")
            .select("line")
            .union(hot_entries.select("line"))
            .subtract(matched)
        )
        unresolved, metrics = materialize_measured(unresolved, lines=F.count("*"))
        if metrics["lines"]:
            probes = self.lines.join(
                broadcast_if_small(unresolved, metrics["lines"]), "line", "left_semi"
            )
            remaining_pairs = remaining_pairs.union(
                self._all_candidates(self._entries(probes), entries)
            )
        return matched.union(self._similar(remaining_pairs.distinct()))

    def _all_candidates(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Find candidates for `probes` in every bucket slice, prefiltering entries by line order and size bounds."""
        probes, metrics = materialize_measured(probes, entries=F.count("*"))
        numerator, denominator = self.threshold.as_integer_ratio()
        bounds = probes.groupBy(F.col("word").alias("wanted")).agg(
            F.floor(F.min("size") * (numerator / denominator)).alias("shortest"),
            F.ceil(
                F.max(
                    (F.col("size") - F.col("place")) * (1 + denominator / numerator)
                    - F.col("size")
                )
            ).alias("longest"),
            F.max("line").alias("last"),
        )
        within_bounds = F.expr(
            "word = wanted and size between shortest and longest and line < `last`"
        )
        eligible_entries = entries.join(
            broadcast_if_small(bounds, metrics["entries"]), within_bounds, "left_semi"
        )
        replicated_probes = probes.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        bucketed = _assign_buckets(eligible_entries, probes=False, indexed=True).union(
            _assign_buckets(replicated_probes, probes=True, indexed=False)
        )
        return self._candidates(bucketed).select("line", "partner")

    def _entries(self, lines: DataFrame) -> DataFrame:
        """Explode each line into index entries for each prefix `word`, with the number of `slices` in its bucket."""
        return (
            lines.select("line", "size", "prefix", F.explode("bitmaps").alias("bitmap"))
            .select(
                "line", "size", "bitmap", F.posexplode("prefix").alias("place", "word")
            )
            .join(broadcast_if_small(self.crowded, self.n_crowded), "word", "left")
            .fillna({"slices": 1})
        )

    def _candidates(self, entries: DataFrame, enough: float = math.inf) -> DataFrame:
        search = partial(
            sketches.candidate_pairs, threshold=self.threshold, enough=enough
        )
        return map_partitions(
            entries.repartition("bucket").sortWithinPartitions("bucket"),
            search,
            sketches.CANDIDATE_SCHEMA,
        )

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Return the `line` of each pair whose exact Jaccard similarity with its `partner` meets the threshold."""
        pairs, metrics = materialize_measured(pairs, lines=2 * F.count("*"))
        if not metrics["lines"]:
            return pairs.select("line")
        line_ids = pairs.select(
            F.explode(F.array("line", "partner")).alias("line")
        ).distinct()
        line_positions = (
            self.lines.join(
                broadcast_if_small(line_ids, metrics["lines"]), "line", "left_semi"
            )
            .groupBy("key")
            .agg(F.collect_list(F.struct("line", "line_no")).alias("places"))
        )
        line_texts = materialize(
            self.texts.join(broadcast_if_small(line_positions, metrics["lines"]), "key")
            .select("places", _split_lines("text").alias("lines"))
            .select("lines", F.inline("places"))
            .select("line", F.get("lines", "line_no").alias("content"))
            .distinct()
        )
        word_sets = [
            F.array_distinct(split_words(F.col(name))).alias(name)
            for name in ("content", "other")
        ]
        intersection_size = F.size(F.array_intersect("content", "other")).cast("bigint")
        total_size = (F.size("content") + F.size("other")).cast("bigint")
        numerator, denominator = self.threshold.as_integer_ratio()
        results = materialize(
            pairs.join(line_texts, "line")
            .join(line_texts.toDF("partner", "other"), "partner")
            .select("line", *word_sets)
            .select(
                "line",
                (
                    intersection_size * (numerator + denominator)
                    >= total_size * numerator
                ).alias("similar"),
            )
        )
        release(pairs, line_texts)
        return results.where("similar").select("line")


def _split_lines(text_column: str) -> Column:
    return F.split(text_column, "\n")


def _find_common_words(lines: DataFrame) -> DataFrame:
    """Return each line's prefix words that are frequent enough to cause a hot bucket."""
    return lines.select(
        "line",
        F.explode(F.slice("prefix", F.col("n_rare") + 1, F.size("prefix"))).alias(
            "word"
        ),
    )


def _assign_buckets(entries: DataFrame, probes: bool, indexed: bool) -> DataFrame:
    width = F.shiftleft(F.expr("length(bitmap) div 8"), sketches.WIDTH_SHIFT)
    bucket = (
        width
        + F.shiftleft(F.col("word").cast("bigint"), sketches.WORD_SHIFT)
        + F.col("slice")
    )
    role_flags = [F.lit(probes).alias("probes"), F.lit(indexed).alias("indexed")]
    return entries.select(
        bucket.alias("bucket"), "line", "size", "place", "bitmap", *role_flags
    )
