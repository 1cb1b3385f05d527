"""Command-line interface. Exits with status 1 if a file load, relation build or data test fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.catalog import QUERIES
from matchlake.functions.registry import register_sql_functions
from matchlake.operators.checks import DataQualityError, Report
from matchlake.plans.quality.quarantine import quarantine_invalid_rows
from matchlake.plans.quality.suite import run_suite
from matchlake.plans.quality.types import check_types
from matchlake.plans.relations import Relations
from matchlake.plans.warehouse import daily, incremental, transform
from matchlake.plans.warehouse.refresh import refresh
from matchlake.plans.warehouse.rollback import withdraw_batches
from matchlake.session import build_session
from matchlake.sources.feeds import FEEDS, SEEDS
from matchlake.sources.ingest import LOADED, ingest
from matchlake.sources.lake import UTIL, Lake, Source
from matchlake.sources.seeds import load_seeds
from matchlake.streaming.ingest import LiveIngest
from matchlake.streaming.jobs import LIVE_TABLES, open_live_table
from matchlake.streaming.live import BronzeLoads, LiveJob

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    lake = Lake(build_session(options.master), options.lake, options.target)
    try:
        return 0 if options.command(lake, options) else 1
    except (DataQualityError, transform.TransformError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1


def _seed(lake: Lake, options: argparse.Namespace) -> bool:
    """Load the two name mapping tables from CSV and register the SQL functions."""
    load_seeds(options.folder, lake)
    register_sql_functions(lake.spark, lake.schema(UTIL))
    return True


def _ingest(lake: Lake, options: argparse.Namespace) -> bool:
    """Load newly landed files into bronze."""
    return _show_file_report(ingest(options.inbox, lake.bronze))


def _transform(lake: Lake, options: argparse.Namespace) -> bool:
    """Rebuild silver and gold, or the named relations."""
    source: Source = lake
    bronze = {feed: lake.read_input(feed.table) for feed in FEEDS}
    if options.strict_types:
        check_types(bronze).raise_if_failed()
    if options.quarantine:
        source = {
            **quarantine_invalid_rows(bronze, lake).sound,
            **{seed.table: lake.read_input(seed.table) for seed in SEEDS},
        }
    _show(
        transform.row_counts(
            transform.build_relations(
                source, lake, options.relations or transform.PUBLISHED
            )
        )
    )
    return True


def _update(lake: Lake, options: argparse.Namespace) -> bool:
    """Incrementally update silver and gold from newly loaded bronze rows."""
    if options.only == "matches":
        incremental.update_match_fact(lake.read_input("matches_raw"), lake)
    elif options.only == "prices":
        incremental.update_market_lines(
            lake.read_input("odds_raw"), lake.read_input("map_participants"), lake
        )
    else:
        daily.update_lake(lake, lake)
        _show(daily.days_in_gold(lake).orderBy(F.desc("match_date_pl"), "competition"))
    return True


def _rollback(lake: Lake, options: argparse.Namespace) -> bool:
    """Roll back a range of bad batches and repair silver and gold."""
    _show(
        withdraw_batches(lake, options.first, options.before)
        .groupBy("relation", "change")
        .count()
    )
    return True


def _test(lake: Lake, options: argparse.Namespace) -> bool:
    """Run the data tests."""
    return _show_check_report(run_suite(Relations(lake.spark, lake)))


def _refresh(lake: Lake, options: argparse.Namespace) -> bool:
    """Ingest, transform and test."""
    result = refresh(options.inbox, lake)
    return all([_show_file_report(result.files), _show_check_report(result.checks)])


def _query(lake: Lake, options: argparse.Namespace) -> bool:
    """Run a diagnostic, an analysis or a model."""
    return _write_or_show(QUERIES[options.name](lake.spark, lake), options.output)


def _sql(lake: Lake, options: argparse.Namespace) -> bool:
    """Run SQL over the lake's tables, with the library's functions."""
    lake.attach()
    incremental.attach_market_lines(lake)
    register_sql_functions(lake.spark)
    return _write_or_show(lake.spark.sql(options.statement), options.output)


def _watch(lake: Lake, options: argparse.Namespace) -> bool:
    """Load landed files into bronze as a stream."""
    job = LiveIngest(lake.bronze)
    return _run_streaming_job(job, job.watch(options.inbox), options.every)


def _stream(lake: Lake, options: argparse.Namespace) -> bool:
    """Stream updates from bronze into a live table."""
    return _run_streaming_job(*open_live_table(lake, options.table), options.every)


def _write_or_show(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
    return True


def _run_streaming_job(
    job: LiveJob, stream: DataFrame | BronzeLoads, trigger_interval: str | None
) -> bool:
    if trigger_interval:
        job.start(stream, processingTime=trigger_interval).awaitTermination()
    else:
        job.catch_up(stream)
    _show(job.read())
    return True


def _show_file_report(report: Report) -> bool:
    _show(report.rows.where(F.col("status") != LOADED).orderBy("file_path"))
    return report.passed


def _show_check_report(report: Report) -> bool:
    _show(report.rows.orderBy("passed", "relation", "column_name", "check_name"))
    return report.passed


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--target", default="dev", help="prod, or the name of a separate set of tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    parsers = {}
    for command in (
        _seed,
        _ingest,
        _transform,
        _update,
        _rollback,
        _test,
        _refresh,
        _query,
        _sql,
        _watch,
        _stream,
    ):
        parsers[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    parsers[_seed].add_argument(
        "folder", help="the folder with map_teams.csv and map_participants.csv"
    )
    parsers[_transform].add_argument(
        "relations", nargs="*", help="by default, all regular relations"
    )
    parsers[_transform].add_argument(
        "--quarantine", action="store_true", help="set aside rows without a key first"
    )
    parsers[_transform].add_argument(
        "--strict-types", action="store_true", help="stop if any value is unreadable"
    )
    parsers[_update].add_argument(
        "--only",
        choices=("matches", "prices"),
        help="upsert just the match or price table",
    )
    parsers[_rollback].add_argument(
        "first", help="the least batch id to withdraw, or its start, such as 20250901"
    )
    parsers[_rollback].add_argument(
        "before", help="the least batch id after them that stays"
    )
    parsers[_query].add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    parsers[_sql].add_argument("statement")
    parsers[_stream].add_argument("table", choices=LIVE_TABLES)
    for command in (_ingest, _refresh, _watch):
        parsers[command].add_argument(
            "inbox", help="the folder into which collectors drop files"
        )
    for command in (_query, _sql):
        parsers[command].add_argument(
            "--output", help="a new Parquet folder for the whole result"
        )
    for command in (_watch, _stream):
        parsers[command].add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    return parser
