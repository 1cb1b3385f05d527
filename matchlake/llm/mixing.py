"""Mix sources to target weights, interleaved so that every contiguous range is also well mixed.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks.
Slot `i` of the schedule is assigned to the source whose interval of [0, 1) contains the fractional part
of `i` times the golden ratio, and a source's n-th slot holds its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.documents import (
    document_key,
    select_documents_by_key,
    text_or_empty,
    split_words,
)
from matchlake.llm.scans import exclusive_prefix_sum, with_prefix_sum
from matchlake.llm.tasks import broadcast_if_small
from matchlake.operators.joins import lookup_join
from matchlake.operators.skew import get_shuffle_task_count
from matchlake.sources.scratch import materialize_measured

# The fractional part of the golden ratio.
GOLDEN_RATIO_CONJUGATE = Decimal("0.618033988749894848")

# Each source is shuffled in partitions of about this many documents, up to `MAX_PARTS` partitions.
DOCUMENTS_PER_PART = 128
MAX_PARTS = 1 << 17


@dataclass(frozen=True)
class MixPlan:
    """A plan for sampling and interleaving `docs`."""

    docs: DataFrame
    id_column: str
    text_column: str
    _sizes: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return one row per segment: `tokens` tokens of `doc_id` from `doc_offset`, at `slot_offset` in `slot`.

        Ordering by `slot` and `slot_offset` gives the training stream. `epoch` counts passes over the `source`.
        """
        return self._pieces.select(
            "slot",
            "slot_offset",
            "source",
            "epoch",
            "key.doc_id",
            "doc_offset",
            "tokens",
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, tokens `taken`, `source` and `first_slot` per input row."""
        columns = [
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        ]
        return self._usage().select(*columns)

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled.

        Texts are never truncated: a document that crosses its source's target counts if at least half is sampled.
        """
        n_copies = F.sum(F.round(F.col("taken") / F.col("size")))
        copy_counts = (
            self._usage()
            .where("taken > 0")
            .groupBy("key")
            .agg(n_copies.alias("copies"))
        )
        return select_documents_by_key(
            self.docs, copy_counts, self.id_column, self.text_column
        )

    def stored_schedule(self, stored_docs: DataFrame) -> DataFrame:
        """Return the `schedule` for the copies in `documents`, with their `start` and `n_tokens` in a token store.

        `stored_docs` lists the store's documents. Each has exactly one output row whose `doc_offset` is 0.
        """
        # The store orders duplicate ids by text hash, and copies of the same text are interchangeable.
        doc_window = Window.partitionBy("doc_id")
        locations = stored_docs.select(
            "doc_id",
            "start",
            "n_tokens",
            F.rank().over(doc_window.orderBy("start")).alias("copy"),
        )
        segments = (
            self._pieces.where(2 * (F.col("end") - F.col("begin")) >= F.col("size"))
            .withColumn("doc_id", F.col("key.doc_id"))
            .withColumn(
                "copy",
                F.dense_rank().over(
                    doc_window.orderBy("key.text_hash", "stream", "begin")
                ),
            )
        )
        return lookup_join(segments, locations, ["doc_id", "copy"]).select(
            *self.schedule().columns, "start", "n_tokens"
        )

    def _usage(self) -> DataFrame:
        usage_by_row = self._pieces.groupBy("row").agg(
            F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self._sizes.join(usage_by_row, "row", "left").fillna({"taken": 0})


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_idx % len(cycle)]
    return (
        docs.select(F.col(source_column).alias("source"))
        .distinct()
        .withColumn("weight", weight)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 1024,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Allocate a token budget of `volume` times the corpus size by the `source` and `weight` columns of `weights`.

    Each source is capped at `max_epochs` times its size; the excess is redistributed to the others by weight.
    Targets are met to the nearest token. `size` is a document's token count and defaults to its word count.
    The result depends on `seed` but not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and duplicate
    weight entries are summed. Null and empty texts have size 0 and are never sampled. Rows are not
    deduplicated by id, and long documents span multiple blocks. An empty input produces an empty mix.
    """
    size = (
        F.size(split_words(text_or_empty(text_column)))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    doc_sizes, corpus_metrics = materialize_measured(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_key(id_column, text_column).alias("key"),
            F.col(source_column).alias("source"),
            size.cast("bigint").alias("size"),
        ),
        tokens=F.sum("size"),
    )
    sources, plan_metrics = materialize_measured(
        _compute_source_targets(
            doc_sizes,
            weights,
            volume * (corpus_metrics["tokens"] or 0),
            max_epochs,
            block_tokens,
        ),
        sources=F.count("*"),
        slots=F.coalesce(F.sum("blocks"), F.lit(0)),
    )
    doc_sizes = lookup_join(
        doc_sizes, broadcast_if_small(sources, plan_metrics["sources"]), ["source"]
    )
    slots = _assign_ranked_slots(
        sources, plan_metrics["sources"], plan_metrics["slots"]
    )
    # The golden ratio sequence can leave a source a few slots short; its last blocks go after the regular slots.
    overflow_slot = plan_metrics["slots"] + F.col("first_block") + F.col("rank")
    segments = _pieces(doc_sizes, block_tokens, seed).join(
        slots, ["stream", "rank"], "left"
    )
    return MixPlan(
        docs,
        id_column,
        text_column,
        doc_sizes,
        segments.withColumn("slot", F.coalesce("slot", overflow_slot)),
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    block_tokens: int,
) -> DataFrame:
    """Return one row per source, numbered by `stream`, with its target in tokens and in blocks."""
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    positive_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: sources reach their cap in order of cap / weight. Assuming all earlier sources are capped
    # gives a lower bound on the level (tokens per unit weight), which is exact for the first uncapped source.
    sort_keys = [F.try_divide(cap, F.col("weight")), "source"]
    remaining_window = Window.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    allocated = exclusive_prefix_sum(F.when(F.col("weight") > 0, cap), [], sort_keys)
    return (
        lookup_join(source_totals, positive_weights, ["source"])
        .withColumn(
            "level",
            F.try_divide(budget - allocated, F.sum("weight").over(remaining_window)),
        )
        .withColumn(
            "share", F.max("level").over(Window.partitionBy()) * F.col("weight")
        )
        .withColumn("target", F.least(cap, F.coalesce("share", F.lit(0.0))))
        .withColumn("quota", F.least(F.round("target").cast("bigint"), F.floor(cap)))
        .withColumn("blocks", F.ceil(F.col("quota") / block_tokens))
        .withColumn("stream", F.row_number().over(Window.orderBy("source")))
        .withColumn("first_block", exclusive_prefix_sum("blocks", [], ["source"]))
        .drop("weight", "level", "share")
    )


def _assign_ranked_slots(sources: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Assign each `slot` to a `stream` and compute its `rank` within that stream."""
    spark = sources.sparkSession
    fraction = (
        F.col("slot").cast("decimal(18, 0)") * F.lit(GOLDEN_RATIO_CONJUGATE) % 1
    ).cast("decimal(18, 18)")
    position = F.floor(fraction * F.lit(Decimal(n_slots))).cast("bigint")
    slot_positions = spark.range(n_slots).toDF("slot").withColumn("ticket", position)

    # Bin the cumulative weights, using as many bins as sources, to turn the range join into an equi-join.
    bin_size = max(1, math.ceil(n_slots / max(1, n_sources)))
    bins = F.expr(
        f"sequence(first_block div {bin_size}, (first_block + blocks - 1) div {bin_size})"
    )
    source_ranges = sources.where("blocks > 0").select(
        "stream", "first_block", "blocks", F.explode(bins).alias("cell")
    )
    slots = (
        slot_positions.withColumn("cell", F.expr(f"ticket div {bin_size}"))
        .join(broadcast_if_small(source_ranges, 2 * n_sources), "cell")
        .where("ticket >= first_block and ticket < first_block + blocks")
        .select(
            "slot",
            "stream",
            F.expr(f"slot div {n_slots // get_shuffle_task_count(spark) + 1}").alias(
                "part"
            ),
        )
    )
    return with_prefix_sum(slots, "rank", F.lit(1), ["stream"], ["slot"]).drop("part")


def _pieces(doc_sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Shuffle documents and split them into per-block segments. `stream` and `rank` identify the block."""
    epochs = F.expr("sequence(0, (quota - 1) div source_size)")
    n_partitions = F.least(
        F.ceil(F.col("documents") / DOCUMENTS_PER_PART), F.lit(MAX_PARTS)
    )
    shuffled = (
        doc_sizes.where("size > 0 and quota > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
        .withColumn("part", F.pmod("draw", n_partitions))
    )
    doc_ranges = (
        with_prefix_sum(
            shuffled, "begin", F.col("size"), ["stream", "epoch"], ["draw", "row"]
        )
        .withColumn("begin", F.col("begin") + F.col("epoch") * F.col("source_size"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), "quota"))
        .where(F.col("begin") < F.col("end"))
    )
    block_ranks = F.expr(
        f"sequence(`begin` div {block_tokens}, (`end` - 1) div {block_tokens})"
    )
    block_start = F.col("rank") * block_tokens
    segment_start = F.greatest("begin", block_start)
    return doc_ranges.withColumn("rank", F.explode(block_ranks)).withColumns(
        {
            "slot_offset": segment_start - block_start,
            "doc_offset": segment_start - F.col("begin"),
            "tokens": F.least("end", block_start + block_tokens) - segment_start,
        }
    )
