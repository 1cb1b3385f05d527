"""Detect and redact PII by scoring candidate spans with gradient-boosted trees and applying calibrated thresholds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.documents import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from matchlake.llm.pii.candidates import (
    PREFILTER_PATTERN,
    extract_features,
    find_candidates,
)
from matchlake.llm.pii.patterns import KINDS, find_plain_spans
from matchlake.llm.tasks import map_partitions
from matchlake.sources.scratch import materialize, materialize_measured, release

_ROWS_PER_BATCH = 5_000
_TRAINING_ROWS_PER_TASK = 25_000
_SPAN_SCHEMA = f"key {KEY_TYPE}, kind string, start int, end int, features array<float>"


@dataclass(frozen=True)
class PiiDetector:
    """A GBT classifier, its probability calibration model and the redaction threshold for each PII kind."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        precision: float = 0.98,
        max_examples: int = 100_000,
        n_trees: int = 20,
    ) -> PiiDetector:
        """Train on at most `max_examples` rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

        A candidate is positive if it exactly matches a ground-truth span. A quarter of the texts is held out
        for calibration. Each kind's threshold is the lowest probability, at least 0.5, at which the holdout
        candidates reach `precision`. A kind that never reaches it falls back to plain spans only.
        """
        key = F.struct(
            F.lit(0).cast("bigint").alias("doc_id"),
            F.xxhash64(text_or_empty("text")).alias("text_hash"),
        )
        sample = materialize(
            examples.select(
                key.alias("key"), text_or_empty("text").alias("text"), "spans"
            )
            .orderBy("key")
            .limit(max_examples)
        )
        ground_truth = (
            sample.select("key", F.inline("spans"))
            .select("key", "kind", "start", "end")
            .distinct()
        )
        labelled, split_counts = materialize_measured(
            _candidates(_extract_spans(sample, plain_too=False))
            .join(
                ground_truth.withColumn("label", F.lit(1.0)),
                ground_truth.columns,
                "left",
            )
            .fillna({"label": 0.0})
            .withColumn("held_back", F.pmod("key.text_hash", F.lit(4)) == 0),
            training=F.count_if(~F.col("held_back")),
            held_back=F.count_if("held_back"),
        )
        if not all(split_counts.values()):
            raise ValueError(
                "The examples hold too few candidates to train and to calibrate on."
            )
        repartitioned = labelled.repartition(
            math.ceil(split_counts["training"] / _TRAINING_ROWS_PER_TASK)
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=7, stepSize=0.3, minInstancesPerNode=4, seed=0
        )
        model = classifier.fit(repartitioned.where("not held_back"))
        holdout = materialize(
            _score_candidates(model, repartitioned.where("held_back")).select(
                "kind", "score", "label"
            )
        )
        calibration = IsotonicRegression(
            featuresCol="score", predictionCol="probability"
        ).fit(holdout)
        thresholds = _select_thresholds(calibration.transform(holdout), precision)
        release(sample, labelled, holdout)
        return cls(model, calibration, thresholds)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector so later runs redact consistently without retraining. Never overwrites a saved one."""
        self.trees.save(f"{folder}/trees")
        self.calibration.save(f"{folder}/calibration")
        thresholds = spark.createDataFrame(
            list(self.thresholds.items()), "kind string, threshold double"
        )
        thresholds.coalesce(1).write.parquet(f"{folder}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PiiDetector:
        """Load a detector written by `save`."""
        return cls(
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
            dict(spark.read.parquet(f"{folder}/thresholds").collect()),
        )

    def find(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the `doc_id` and PII `spans` of every row, including duplicate rows and null ids.

        A span has a `kind`, `start` and `end` in code points, and `plain`, which is false for model predictions.
        Spans are ordered by kind and start. Plain spans are always kept; a predicted span is dropped only if
        another span contains it. Null and empty texts have no spans, and long texts are scanned in full.
        """
        texts = select_keyed_texts(docs, id_column, text_column)
        joined = texts.select("key").join(self._spans_by_key(texts), "key", "left")
        return joined.select(
            "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
        )

    def redact(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Replace the spans from `find` with placeholders such as [EMAIL], merging overlaps. Nulls are preserved."""

        @F.arrow_udf("string")
        def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
            return pa.array(
                map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
            )

        spans = self._spans_by_key(select_keyed_texts(docs, id_column, text_column))
        redacted_row = F.col("row").withField(
            text_column, redact_udf(F.col("row")[text_column], "spans")
        )
        joined = select_keyed_rows(docs, id_column, text_column).join(
            spans, "key", "left"
        )
        return joined.withColumn("row", redacted_row).select("row.*")

    def _spans_by_key(self, texts: DataFrame) -> DataFrame:
        spans = materialize(_extract_spans(texts, plain_too=True))
        threshold_map = F.create_map(
            *(
                F.lit(item)
                for kind in KINDS
                for item in (kind, self.thresholds.get(kind, math.inf))
            )
        )
        scored = self.calibration.transform(
            _score_candidates(self.trees, _candidates(spans))
        )
        columns = [
            "key",
            "kind",
            "start",
            "end",
            F.col("features").isNull().alias("plain"),
        ]
        predicted = scored.where(
            F.col("probability") >= threshold_map[F.col("kind")]
        ).select(*columns)

        span_window = Window.partitionBy("key").orderBy(
            "start", F.desc("end"), F.desc("plain"), "kind"
        )
        prev_max_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("place")
        sorted_spans = F.sort_array(
            F.collect_set(F.struct(kind_order, "kind", "start", "end", "plain"))
        )
        return (
            predicted.union(spans.where("features is null").select(*columns))
            .withColumn("reach", F.coalesce(prev_max_end, F.lit(0)))
            .where("plain or `end` > reach")
            .groupBy("key")
            .agg(
                F.transform(sorted_spans, lambda span: span.dropFields("place")).alias(
                    "spans"
                )
            )
        )


def _extract_spans(texts: DataFrame, plain_too: bool) -> DataFrame:
    """Return one row per candidate with its `features`. If `plain_too`, include plain spans with null `features`."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.filter(
            pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
        ).to_pylist():
            key, text = row["key"], row["text"]
            plain_spans = set(find_plain_spans(text)) if plain_too else set()
            yield from ((key, *span, None) for span in plain_spans)
            yield from (
                (key, *span, extract_features(text, span))
                for span in find_candidates(text)
                if span not in plain_spans
            )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = chain.from_iterable(map(process_batch, batches))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield list(zip(*chunk))

    return map_partitions(texts.select("key", "text"), process_partition, _SPAN_SCHEMA)


def _candidates(spans: DataFrame) -> DataFrame:
    return spans.where("features is not null").withColumn(
        "features", array_to_vector("features")
    )


def _score_candidates(
    model: GBTClassificationModel, candidates: DataFrame
) -> DataFrame:
    return model.transform(candidates).select(
        *candidates.columns, vector_to_array("probability")[1].alias("score")
    )


def _select_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    by_threshold = scored.where("probability >= 0.5").groupBy("kind", "probability")
    cumulative_window = Window.partitionBy("kind").orderBy(F.desc("probability"))
    precision_curve = by_threshold.agg(
        F.sum("label").alias("right"), F.count("*").alias("chosen")
    ).withColumn(
        "precision",
        F.sum("right").over(cumulative_window)
        / F.sum("chosen").over(cumulative_window),
    )
    return dict(
        precision_curve.where(F.col("precision") >= min_precision)
        .groupBy("kind")
        .agg(F.min("probability"))
        .collect()
    )


def _redact_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
