"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
auxiliary tables `labels` and `benchmark`. All stages except the last preserve the input schema,
including any extra columns regardless of their names. Text is never truncated, null text is treated
as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm import queries
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.llm.tables import read_table
from matchlake.sources.scratch import materialize, new_path, release


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop the documents it flags.

    Rows are classified by text only, so duplicates and rows with a null id get no special handling.
    Null labels are ignored, and nothing is dropped unless the labels include both classes.
    """
    return queries.train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Exact duplicates are reduced to one row, and all texts without words form one cluster. Null ids sort
    last, and ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark.

    Duplicates and rows with a null id get no special handling. Empty texts and benchmark items never match.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source's weight, preserving its id.

    Null is treated as its own source. Duplicate rows count separately, and rows without words are excluded.
    """
    return queries.build_training_mix(docs).documents()


def encoded(
    spark: SparkSession, docs: DataFrame, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location in them.

    All rows are written, including duplicates. Null ids sort first, and empty text is encoded as just
    the end-of-document token.
    """
    return queries.store_and_verify(docs, destination or new_path(spark, "tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
    ("token_output", encoded),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result as Parquet.

    Token files are written to `destination`, or by default to a temporary path that lasts until the
    application exits. They are sorted by id, so the training order is written alongside them as the
    Parquet table `schedule`. Ordered by `slot` and `slot_offset`, it lists each word span with the
    `start` and `n_tokens` of its document's token ids.
    """
    destination = destination or new_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-2]:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)

    # The last two stages share one mix, because its schedule cannot be recovered from the sampled rows.
    mix = queries.build_training_mix(docs)
    sampled_docs = materialize(mix.documents())
    release(docs)
    token_index = materialize(encoded(spark, sampled_docs, sf_dir, destination))
    release(sampled_docs)
    mix.stored_schedule(token_index).orderBy("slot", "slot_offset").write.parquet(
        f"{destination}/schedule"
    )
    return token_index
