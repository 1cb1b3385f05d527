"""Reader for the corpus tables: `documents`, `labels`, `benchmark`, `pages` and `embeddings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.tasks import TEXT_DEFAULTS
from matchlake.session import apply_defaults


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet`."""
    return apply_defaults(spark, TEXT_DEFAULTS).read.parquet(
        f"{folder}/{table}.parquet"
    )
