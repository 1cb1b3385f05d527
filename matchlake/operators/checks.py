"""Data quality checks, and the report that jobs use to return failures to their callers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.joins import union_all
from matchlake.sources.scratch import materialize_measured

logger = logging.getLogger(__name__)


class DataQualityError(Exception):
    """Raised when a report has failures that prevent the caller from continuing."""


@dataclass(frozen=True)
class Report:
    """A job's output rows and the number of `failures` among them."""

    subject: str
    rows: DataFrame
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0

    def raise_if_failed(self) -> Report:
        """Raise `DataQualityError` if there are failures."""
        if not self.passed:
            raise DataQualityError(f"{self.subject}: {self.failures}")
        return self


def build_report(subject: str, df: DataFrame, failure_condition: Column) -> Report:
    """Materialize `df`, count the rows matching `failure_condition`, and log a warning if there are any."""
    materialized_df, metrics = materialize_measured(
        df, failures=F.count_if(failure_condition)
    )
    if metrics["failures"]:
        logger.warning("%s: %d", subject, metrics["failures"])
    return Report(subject, materialized_df, metrics["failures"])


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints for one relation.

    The `key` must be unique and non-null. With `no_duplicates`, it is also checked for duplicates with
    null treated as a value. `accepted` maps columns to their allowed values.
    """

    relation: str
    key: str | None = None
    not_null: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    no_duplicates: bool = False

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return one row per check with its number of `failures`. Key and not-null checks share one scan."""
        keys = [self.key] if self.key else []
        required_columns = [*keys, *self.not_null]
        null_counts = [
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in required_columns
        ]
        key_stats_df = df.groupBy(keys).agg(
            (F.count("*") > 1).alias("repeated"), *null_counts
        )
        failure_counts = {
            (name, "not_null"): F.coalesce(F.sum(f"null_{name}"), F.lit(0))
            for name in required_columns
        }
        if self.key:
            failure_counts[self.key, "unique"] = F.count_if(
                F.col("repeated") & F.col(self.key).isNotNull()
            )
        if self.key and self.no_duplicates:
            failure_counts[self.key, "no_duplicates"] = F.count_if("repeated")

        results = (
            [self._tabulate(key_stats_df, failure_counts)] if failure_counts else []
        )
        for name, values in self.accepted.items():
            invalid_count = F.count_if(~F.col(name).isin(*values))
            results.append(
                self._tabulate(
                    df.select(name).distinct(),
                    {(name, "accepted_values"): invalid_count},
                )
            )
        return union_all(results)

    def not_evaluated(self, spark: SparkSession) -> DataFrame:
        """Return the results for an unreadable relation: every check fails, with a null failure count."""
        columns = filter(None, [self.key, *self.not_null, *self.accepted])
        results_df = self.evaluate(
            spark.range(0).withColumns(dict.fromkeys(columns, F.lit("")))
        )
        return results_df.withColumns(
            {"failures": F.lit(None).cast("bigint"), "passed": F.lit(False)}
        )

    def _tabulate(
        self, df: DataFrame, failure_counts: Mapping[tuple[str, str], Column]
    ) -> DataFrame:
        results = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(check).alias("check_name"),
                count.alias("failures"),
            )
            for (column, check), count in failure_counts.items()
        ]
        return (
            df.agg(F.array(*results).alias("results"))
            .select(F.lit(self.relation).alias("relation"), F.inline("results"))
            .withColumn("passed", F.col("failures") == 0)
        )


def run_expectations(relations: Iterable[tuple[Expectations, DataFrame]]) -> Report:
    """Run all checks on every relation without stopping at the first failure."""
    return combine_check_results(
        expectations.evaluate(df) for expectations, df in relations
    )


def combine_check_results(results: Iterable[DataFrame]) -> Report:
    """Combine check results into one report."""
    return build_report("data tests that failed", union_all(results), ~F.col("passed"))
