"""Linear toxicity classifier over character n-grams with naive Bayes scaling (Wang and Manning, 2012).

Each n-gram count is multiplied by its log-count ratio, which measures how much more likely the n-gram is
in toxic texts, and the products are the input to logistic regression. Only n-grams positively associated
with toxicity become features, so friendly words around an insult cannot offset it.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from matchlake.llm.arrays import lengths_to_offsets
from matchlake.llm.counters import count_hashes
from matchlake.llm.documents import text_or_empty
from matchlake.llm.tasks import (
    broadcast_if_small,
    map_partitions,
    slice_by_bytes,
    prepare_executors,
)
from matchlake.sources.files import escape_glob
from matchlake.sources.scratch import materialize, materialize_measured, release

NGRAM_LENGTHS = range(3, 9)
HASH_BITS = 22

# An n-gram becomes a feature if its log-count ratio and its G statistic (10.83 is p < 0.001) exceed these.
MIN_LOG_RATIO = 1.0
MIN_SIGNIFICANCE = 10.83

# Repeats within a text help distinguish insults from noise, but are capped so no single text dominates the counts.
MAX_COUNTED_REPEATS = 3

# Counts are scaled by the square root of TYPICAL_WORDS / (words + PRIOR_WORDS).
TYPICAL_WORDS = 300
PRIOR_WORDS = 50

# Gives five tasks at the default sample size, so Spark aggregates gradients without a shuffle per iteration.
_TRAINING_ROWS_PER_TASK = 20_000

_TEXT_BATCH_BYTES = 128 << 10
_MODEL_SCHEMA = "ngrams array<int>, weights array<float>, intercept double"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with an intercept and one weight per hashed n-gram (coefficient times log-count ratio)."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 100_000,
        max_features: int = 20_000,
        penalty: float = 30.0,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Train on the full texts of a deterministic sample of at most `max_training_rows` labelled ids.

        Null ids and labels other than 0 and 1 are ignored, and an id with both labels is toxic. Class weights
        are balanced, and `penalty` is the L2 regularization strength relative to the summed loss. If a class
        has no examples or no n-gram is discriminative, the model gives every text the same score below 0.5.

        Aggregation order across tasks is nondeterministic, so two fits can disagree on texts that score very
        near the threshold. For reproducible filtering, `save` one model and `load` it on reruns.
        """
        doc_id = F.col(id_column).alias("id")
        label = F.col(label_column).cast("int").alias("label")
        valid_labels_df = labels.select(doc_id, label).where(
            "id is not null and label in (0, 1)"
        )
        sample_df = (
            valid_labels_df.groupBy("id")
            .agg(F.max("label").alias("label"))
            .orderBy(F.xxhash64("id"), "id")
        )
        training_df, class_counts = materialize_measured(
            docs.select(doc_id, text_or_empty(text_column).alias("text"))
            .join(
                broadcast_if_small(
                    sample_df.limit(max_training_rows), max_training_rows
                ),
                "id",
            )
            .select("label", "text"),
            toxic=F.count_if(F.col("label") == 1),
            clean=F.count_if(F.col("label") == 0),
        )
        weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
        intercept = -math.log(class_counts["clean"] + 2)
        if class_counts["toxic"] and class_counts["clean"]:
            ngrams, ratios = _select_discriminative_ngrams(training_df, max_features)
            if len(ngrams):
                coefficients, intercept = _fit_logistic_regression(
                    training_df,
                    ngrams,
                    ratios,
                    class_counts["toxic"],
                    class_counts["clean"],
                    penalty,
                )
                weights[ngrams] = coefficients * ratios
        release(training_df)
        return cls(weights, intercept)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single-row Parquet table. Fails if `folder` already exists."""
        ngrams = np.flatnonzero(self.weights)
        row = ngrams.tolist(), self.weights[ngrams].tolist(), self.intercept
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by `save`."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(escape_glob(folder)).first()
        weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
        weights[row.ngrams] = row.weights
        return cls(weights, row.intercept)

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability that the full text is toxic. It depends only on the text; null is treated as empty."""
        prepare_executors(spark)
        weights = spark.sparkContext.broadcast(self.weights)
        intercept = self.intercept

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.concatenate(
                [
                    [],
                    *(
                        _compute_margins(batch, weights.value)
                        for batch in slice_by_bytes(texts, _TEXT_BATCH_BYTES)
                    ),
                ]
            )
            return pa.array(np.exp(-np.logaddexp(0, -(margins + intercept))))

        return toxicity(text_or_empty(text_column))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, preserving duplicates and all columns."""
        return docs.where(self.score(docs.sparkSession, text_column) < threshold)


class _Ngrams:
    """Lowercase character n-grams of a batch of texts. Each spans at most one word and its adjacent separators."""

    def __init__(self, texts: pa.Array) -> None:
        padded_texts = [f" {text.lower()} " for text in texts.to_pylist()]
        self.lengths = np.array([len(text) for text in padded_texts])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        code_points = np.frombuffer(
            "".join([*padded_texts, " " * NGRAM_LENGTHS.stop]).encode("utf-32-le"),
            "<u4",
        )
        self._in_word = _word_character_mask().take(code_points, mode="clip")
        self._codes = code_points * self._in_word
        word_counts = np.add.reduceat(
            self._in_word[1:] > self._in_word[:-1], self.starts, dtype=np.int64
        )
        self.scales = np.sqrt(TYPICAL_WORDS / (word_counts + PRIOR_WORDS))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and hashes of the n-grams of each length."""
        total_length = int(self.lengths.sum())
        hashes = np.ones(total_length, dtype=np.uint32)
        within_word = np.ones(total_length, dtype=bool)
        for length in range(1, NGRAM_LENGTHS.stop):
            hashes = (
                hashes ^ self._codes[length - 1 :][:total_length]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if length > 2:
                within_word &= self._in_word[length - 2 :][:total_length]
            if length in NGRAM_LENGTHS:
                positions = np.flatnonzero(within_word)
                yield positions, hashes[positions] >> (32 - HASH_BITS)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be in ascending order."""
        return np.repeat(
            np.arange(len(self.starts)),
            np.diff(np.searchsorted(positions, self.starts), append=len(positions)),
        )


@cache
def _word_character_mask() -> np.ndarray:
    """Flag code points that are letters, marks, digits or pictographs. The last entry covers all above U+FFFF."""
    categories = map(unicodedata.category, map(chr, range(0x10000)))
    return np.array(
        [*(category[0] in "LMN" or category == "So" for category in categories), True]
    )


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    ngrams = _Ngrams(texts)
    return ngrams.scales * sum(
        np.bincount(ngrams.owners(positions), weights[hashes], len(texts))
        for positions, hashes in ngrams
    )


def _select_discriminative_ngrams(
    training_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams most significantly associated with toxicity and their naive Bayes log-count ratios."""

    def extract_labelled_hashes(batch: pa.RecordBatch) -> np.ndarray:
        ngrams = _Ngrams(batch["text"])
        pairs = np.sort(
            np.concatenate(
                [
                    ngrams.owners(positions) << HASH_BITS | hashes
                    for positions, hashes in ngrams
                ]
            )
        )
        pairs = np.delete(
            pairs,
            np.flatnonzero(pairs[MAX_COUNTED_REPEATS:] == pairs[:-MAX_COUNTED_REPEATS]),
        )
        return batch["label"].to_numpy()[pairs >> HASH_BITS] << HASH_BITS | pairs & (
            (1 << HASH_BITS) - 1
        )

    clean_counts, toxic_counts = count_hashes(
        training_df, extract_labelled_hashes, 2 << HASH_BITS
    ).reshape(2, -1)
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    toxic_hashes = np.flatnonzero(toxic_counts)
    clean_counts, toxic_counts = clean_counts[toxic_hashes], toxic_counts[toxic_hashes]
    # Smoothing adds two pseudocounts, split in proportion to the class totals, so an unseen n-gram has ratio 0.
    ratios = np.log(toxic_counts / toxic_fraction + 2) - np.log(
        clean_counts / (1 - toxic_fraction) + 2
    )
    significance = 2 * sum(
        observed
        * np.log(
            np.maximum(observed, 1)
            / ((toxic_counts + clean_counts) * expected_fraction)
        )
        for observed, expected_fraction in (
            (toxic_counts, toxic_fraction),
            (clean_counts, 1 - toxic_fraction),
        )
    )
    eligible_indices = np.flatnonzero(
        (ratios > MIN_LOG_RATIO) & (significance > MIN_SIGNIFICANCE)
    )
    top_indices = eligible_indices[
        np.argsort(-significance[eligible_indices], kind="stable")[:limit]
    ]
    return toxic_hashes[top_indices], ratios[top_indices]


def _fit_logistic_regression(
    training_df: DataFrame,
    ngrams: np.ndarray,
    ratios: np.ndarray,
    toxic_count: int,
    clean_count: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    row_count = toxic_count + clean_count
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    features_df = materialize(
        map_partitions(
            training_df,
            partial(_build_feature_vectors, chosen=ngrams, ratios=ratios),
            schema,
            _TEXT_BATCH_BYTES,
        ).withColumn(
            "weight",
            F.when(F.col("label") == 1, row_count / 2 / toxic_count).otherwise(
                row_count / 2 / clean_count
            ),
        )
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / row_count,
        standardization=False,
        maxIter=300,
        tol=1e-4,
    )
    model = estimator.fit(
        features_df.coalesce(math.ceil(row_count / _TRAINING_ROWS_PER_TASK))
    )
    release(features_df)
    return model.coefficients.toArray(), model.intercept


def _build_feature_vectors(
    batches: Iterator[pa.RecordBatch], chosen: np.ndarray, ratios: np.ndarray
) -> Iterator[list]:
    """Yield the labels and the scaled counts of the `chosen` n-grams in Spark's sparse vector layout."""
    hash_to_feature = np.full(1 << HASH_BITS, -1, dtype=np.int32)
    hash_to_feature[chosen] = np.arange(len(chosen))
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    for batch in batches:
        ngrams, flat_indices = _Ngrams(batch["text"]), []
        for positions, hashes in ngrams:
            feature_indices = hash_to_feature[hashes]
            flat_indices.append(
                ngrams.owners(positions[feature_indices >= 0]) * len(chosen)
                + feature_indices[feature_indices >= 0]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_indices, feature_indices = np.divmod(flat_indices, len(chosen))
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(batch)))
        field_arrays = [
            pa.array(np.zeros(len(batch), dtype=np.int8)),
            pa.array(np.full(len(batch), len(chosen), dtype=np.int32)),
            pa.ListArray.from_arrays(
                offsets, feature_indices.astype(np.int32), fields[2].type
            ),
            pa.ListArray.from_arrays(
                offsets,
                counts * ratios[feature_indices] * ngrams.scales[text_indices],
                fields[3].type,
            ),
        ]
        yield [batch["label"], pa.StructArray.from_arrays(field_arrays, fields=fields)]
