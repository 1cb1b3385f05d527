"""Read and write the manually maintained name mapping CSVs (seeds), and load them into lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.checks import Expectations, run_expectations
from matchlake.sources.feeds import SEEDS, Seed
from matchlake.sources.lake import UTIL, Lake

# RFC 4180 with a header. Leading and trailing whitespace is preserved, and "" is an empty string, not null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def seed_expectations(seed: Seed) -> Expectations:
    """Return a seed's data quality checks: source names are unique and no name is null."""
    return Expectations(seed.table, key=seed.source, not_null=[seed.target])


def read_seed(spark: SparkSession, seed: Seed, path: str) -> DataFrame:
    """Read a seed from a CSV file or folder, failing on a header mismatch or a malformed record."""
    options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(seed.schema).options(**options).csv(path)


def write_seed(df: DataFrame, seed: Seed, path: str) -> None:
    """Write a seed as CSV files in a new folder."""
    df.select(seed.source, seed.target).write.options(
        **CSV_OPTIONS, quoteAll="true"
    ).csv(path)


def load_seeds(folder: str, lake: Lake) -> dict[Seed, DataFrame]:
    """Overwrite the lake's lookup tables from `<folder>/<table>.csv`, and return the stored tables.

    Both files are validated before either table is overwritten.
    """
    seed_dfs = {
        seed: read_seed(lake.spark, seed, f"{folder}/{seed.table}.csv")
        for seed in SEEDS
    }
    run_expectations(
        [(seed_expectations(seed), df) for seed, df in seed_dfs.items()]
    ).raise_if_failed()
    return {seed: lake.publish(UTIL, seed.table, df) for seed, df in seed_dfs.items()}
