"""Queries that run each corpus operator on a full table in a data folder, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import build_contamination_report
from matchlake.llm.html_text import extract_main_text
from matchlake.llm.line_dedup import drop_near_duplicate_lines
from matchlake.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from matchlake.llm.pii.detector import PiiDetector
from matchlake.llm.pii.examples import generate_synthetic_examples
from matchlake.llm.pii.patterns import KINDS
from matchlake.llm.simhash import find_near_duplicate_groups
from matchlake.llm.tables import read_table
from matchlake.llm.token_store import write_token_store
from matchlake.llm.tokenizer import Encoder, tokenizer_path
from matchlake.llm.top_k import quantize, top_k_inner_product
from matchlake.llm.toxicity import ToxicityModel
from matchlake.sources.scratch import new_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new token store and return each document's position in it and a checksum of its stored token ids."""
    return store_and_verify(
        read_table(spark, folder, "documents"), new_path(spark, "tokens")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate component."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's plain PII spans, plus all `spans` to redact."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = pii_detector(spark).find(read_table(spark, folder, "documents"))
    return detections.withColumn(
        "plain", F.filter("spans", lambda span: span.plain)
    ).select(
        "doc_id",
        *map(count_plain_spans, KINDS),
        F.sha2(serialize_spans(F.col("plain")), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th embedding, quantized to steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_inner_product(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, exclude_own_id=True
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, folder, "documents")).usage()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document, dropping lines with a word-level Jaccard similarity of at least 0.8 to an earlier line."""
    return drop_near_duplicate_lines(
        read_table(spark, folder, "documents"), threshold=0.8
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    score = train_toxicity_model(docs, read_table(spark, folder, "labels")).score(spark)
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pii_detector(spark: SparkSession) -> PiiDetector:
    """Train a PII detector on synthetic examples, since no table has PII labels."""
    return PiiDetector.fit(generate_synthetic_examples(spark, 8_000))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return ToxicityModel.fit(docs, labels.where(~_is_held_out()))


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, with cyclic weights 5, 2, 1 and at most two epochs per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def store_and_verify(docs: DataFrame, destination: str) -> DataFrame:
    """Write a token store, read it back, and return `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    encoder = Encoder.load(
        docs.sparkSession, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    stored_docs = write_token_store(docs, destination, encoder).documents(as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
