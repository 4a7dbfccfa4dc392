"""CLI commands that run to completion: batch jobs, publishing stored clicks, and query plans."""

from __future__ import annotations

import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame

from clickmill.batch.backfill import (
    backfill_windows,
    build_click_sketches,
    build_rollups,
    build_visitor_sketches,
)
from clickmill.batch.compaction import compact_archive
from clickmill.batch.daily import MergedDailyCounts, write_daily_counts
from clickmill.batch.listing import ListingPeriods
from clickmill.batch.loads import (
    load_lookup_lines,
    load_stdout_lines,
    load_until_first_invalid,
    load_web_requests,
    publish_clicks,
)
from clickmill.batch.retention import ClickStore
from clickmill.cli.options import (
    Subparsers,
    add_command,
    add_folder,
    add_lookup,
    add_topics,
    add_windows,
    topic_from_options,
    windows_from_options,
)
from clickmill.operators.encode import CLICK_PARTITIONS
from clickmill.plans.catalogue import discover_plans, summary
from clickmill.session import build_session
from clickmill.sinks.archive import archive_table
from clickmill.sources.lookup import load_lookup
from clickmill.sources.schemas import TABLE_SCHEMAS
from clickmill.sources.topics import CLICKS_TOPIC

logger = logging.getLogger(__name__)


def _init_daily_counts(history: DataFrame, folder: str) -> None:
    MergedDailyCounts(history.sparkSession, folder).start_from(history)


def _merge_daily_counts(records: DataFrame, folder: str) -> None:
    MergedDailyCounts(records.sparkSession, folder).merge(records)


def _run_strict_load(records: DataFrame, folder: str) -> None:
    load_result = load_until_first_invalid(records, folder)
    if load_result.failed:
        load_result.report.filter("stopped_at IS NOT NULL").orderBy(
            "partition_no"
        ).show()
        raise SystemExit(
            f"the load stopped at a bad record; the whole report is in {folder}/loads"
        )


def _load_lookup_snapshots(lines: DataFrame, folder: str) -> None:
    load_lookup_lines(lines, folder)
    ListingPeriods(lines.sparkSession, f"{folder}/periods").merge(lines)


def _apply_retention(history: DataFrame, folder: str) -> None:
    store = ClickStore(history.sparkSession, folder)
    store.put_days(history)
    store.roll_up()


# Job name -> (job function, name of its input schema in TABLE_SCHEMAS).
_JOBS = {
    "daily-counts": (write_daily_counts, "click_records"),
    "start-counts": (_init_daily_counts, "click_history"),
    "merge-counts": (_merge_daily_counts, "click_records"),
    "strict-load": (_run_strict_load, "click_records"),
    "stdout-lines": (load_stdout_lines, "stdout_lines"),
    "web-logs": (load_web_requests, "web_requests"),
    "list-editions": (_load_lookup_snapshots, "lookup_file_lines"),
    "retention": (_apply_retention, "click_history"),
    "rollups": (build_rollups, "click_history"),
    "click-sketches": (build_click_sketches, "click_history"),
    "visitor-sketches": (build_visitor_sketches, "web_requests"),
}


def batch(options: Namespace) -> None:
    """Run a batch job, writing to a folder that persists across runs. Reruns are idempotent."""
    job, schema_name = _JOBS[options.job]
    job(_read_table(options.input, schema_name), options.folder)


def backfill(options: Namespace) -> None:
    """Recompute the three window outputs from stored clicks, overwriting the days they cover."""
    history = _read_table(options.clicks, "click_history")
    lookup = load_lookup(history.sparkSession, options.lookup)
    backfill_windows(
        history, lookup, options.folder, windows_from_options(options), options.days
    )


def compact(options: Namespace) -> None:
    """Compact the small files of each completed hour in the archive that `stream archive` writes to a job folder."""
    compact_archive(archive_table(build_session(), f"{options.folder}/archive"))


def publish(options: Namespace) -> None:
    """Publish stored clicks to the click topic."""
    history = _read_table(options.clicks, "click_history")
    topic = topic_from_options(history.sparkSession, options, CLICKS_TOPIC)
    rejected_df = publish_clicks(history, topic, options.folder, options.partitions)
    logger.info(
        "%d rows had no url or no valid time and were set aside in %s",
        rejected_df.count(),
        options.folder,
    )


def plans(_: Namespace) -> None:
    """List the plans available to `run`."""
    for name, plan in discover_plans().items():
        print(f"{name:30} {summary(plan)}")


def run(options: Namespace) -> None:
    """Run one plan on a folder of recorded tables, then show the first rows or write the full result."""
    result = discover_plans()[options.plan](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def add_commands(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, batch, add_folder)
    job_schemas = ", ".join(
        f"{name} ({schema_name})" for name, (_, schema_name) in _JOBS.items()
    )
    parser.add_argument(
        "job",
        choices=_JOBS,
        metavar="JOB",
        help=f"each with the form of its input: {job_schemas}",
    )
    parser.add_argument("input", help="a Parquet file or folder")

    clicks_help = "Parquet in the form of click_history"
    parser = add_command(subparsers, backfill, add_folder, add_lookup, add_windows)
    parser.add_argument("clicks", help=clicks_help)
    parser.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="replace only these",
    )
    add_command(subparsers, compact, add_folder)
    parser = add_command(subparsers, publish, add_topics, add_folder)
    parser.add_argument("clicks", help=clicks_help)
    parser.add_argument(
        "--partitions",
        type=int,
        default=CLICK_PARTITIONS,
        help="partitions of the click topic",
    )

    add_command(subparsers, plans)
    parser = add_command(subparsers, run)
    parser.add_argument("plan", choices=list(discover_plans()), metavar="PLAN")
    parser.add_argument("data", help="the folder that holds each table as NAME.parquet")
    parser.add_argument("--output", help="a new folder for the result, as Parquet")


def _read_table(path: str, schema_name: str) -> DataFrame:
    return build_session().read.schema(TABLE_SCHEMAS[schema_name]).parquet(path)
