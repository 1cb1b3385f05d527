"""Build document keys and join per-document results back to the input rows.

Operators work on a narrow projection of their input, so its other columns can have any name. A document's
`key` is a struct of its integer id and a hash of its text. Rows with a null or duplicate id therefore
remain distinct unless their texts are also equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_or_empty(text_column: str) -> Column:
    """Cast the text column to string, replacing null with an empty string."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build the composite document key. Keys sort by id, nulls first."""
    doc_id = F.col(id_column).cast("bigint")
    text_hash = F.xxhash64(text_or_empty(text_column))
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the `key` and `text` of every row."""
    return docs.select(
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )


def select_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the `key` of every row, with all input columns packed into the `row` struct."""
    return docs.select(
        document_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )


def deduplicate_by_key(df: DataFrame, order: Column) -> DataFrame:
    """Keep the first row per `key` by `order`. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order))
    # A materialized key has nullable fields. Match that type, or a later join would shuffle the texts a second time.
    typed_df = df.withColumn("key", F.col("key").cast(KEY_TYPE))
    return typed_df.withColumn("repeat", row_number).where("repeat = 1").drop("repeat")


def select_documents_by_key(
    docs: DataFrame, copy_counts: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents whose `key` is in `copy_counts`, each repeated `copies` times, with the columns of `docs`."""
    tiebreaker = F.col("row").dropFields(text_column).cast("string")
    matched_docs = deduplicate_by_key(
        select_keyed_rows(docs, id_column, text_column), tiebreaker
    ).join(copy_counts, "key")
    return matched_docs.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
