"""The end-to-end daily pipeline, from landed files to validated gold tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from matchlake.operators.checks import Report
from matchlake.plans.quality.suite import run_suite
from matchlake.plans.relations import Relations
from matchlake.plans.warehouse.transform import build_relations
from matchlake.sources.ingest import DAILY_RUN, LoadPolicy, ingest
from matchlake.sources.lake import UTIL, Lake


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the file ingestion log, published tables and data quality results."""

    files: Report
    tables: dict[str, DataFrame]
    checks: Report


def refresh(
    landing_dir: str, lake: Lake, policy: LoadPolicy = DAILY_RUN
) -> RefreshResult:
    """Ingest landed files, rebuild silver and gold, and publish data quality results as `quality_report`.

    Rejected files and failed checks are reported but do not block valid data from being published.
    Every stage is idempotent, so the pipeline can be rerun after an interruption at any point.
    """
    files = ingest(landing_dir, lake.bronze, policy)
    tables = build_relations(lake, lake)
    checks = run_suite(Relations(lake.spark, lake))
    return RefreshResult(
        files,
        tables,
        replace(checks, rows=lake.publish(UTIL, "quality_report", checks.rows)),
    )
