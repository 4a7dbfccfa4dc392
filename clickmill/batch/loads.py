"""Jobs that load raw records and lines into tables and publish stored clicks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clickmill.functions.periods import utc_day
from clickmill.operators.decode import decode_clicks, get_rejected_records
from clickmill.operators.encode import CLICK_PARTITIONS, click_records, is_publishable
from clickmill.operators.joins import materialize_table
from clickmill.operators.lines import parse_lookup_lines, parse_stdout_lines
from clickmill.operators.offsets import count_distinct_offsets
from clickmill.sinks.ledger import Deduplicator, append_new_rows
from clickmill.sinks.tables import ParquetTable, route_to_tables
from clickmill.sinks.versions import VersionedTable
from clickmill.sources.schemas import CLICK_SCHEMA, CLICK_RECORD_KEY, TABLE_SCHEMAS
from clickmill.sources.topics import Topic

LOAD_REPORT_SCHEMA = "partition_no bigint, stopped_at bigint, loaded bigint, pending bigint, load_status string"
LOOKUP_ENTRIES_VIEW = "lookup_entries"


class StrictLoadResult(NamedTuple):
    clicks: ParquetTable
    report: DataFrame
    failed: bool


class StdoutTables(NamedTuple):
    clicks: ParquetTable
    quarantine: ParquetTable
    others: ParquetTable


class LookupTables(NamedTuple):
    entries: ParquetTable
    malformed: ParquetTable


def load_until_first_invalid(records: DataFrame, folder: str) -> StrictLoadResult:
    """Load each partition's clicks, stopping at its first invalid record.

    Each run writes a report to `loads` with every partition's `stopped_at` offset and its `loaded` and
    `pending` record counts. `load_status` is 'failed' if any partition stopped.
    """
    spark = records.sparkSession
    rejected = get_rejected_records(records)
    stop_offsets = materialize_table(
        rejected.groupBy("partition_no").agg(F.min("record_offset").alias("stopped_at"))
    )
    flagged = records.join(stop_offsets.joinable, "partition_no", "left").withColumn(
        "is_loaded", expr("stopped_at IS NULL OR record_offset < stopped_at")
    )
    clicks_table = ParquetTable(spark, f"{folder}/clicks", CLICK_SCHEMA)
    new_records = Deduplicator(CLICK_RECORD_KEY, [clicks_table]).unseen(
        flagged.filter("is_loaded")
    )
    clicks_table.append(decode_clicks(new_records, fail_on_bad=True))
    report = (
        count_distinct_offsets(flagged, ["partition_no", "stopped_at", "is_loaded"])
        .groupBy("partition_no", "stopped_at")
        .agg(
            expr("sum(if(is_loaded, records, 0)) AS loaded"),
            expr("sum(if(is_loaded, 0, records)) AS pending"),
        )
        .withColumn("load_status", lit("failed" if stop_offsets.rows else "complete"))
    )
    return StrictLoadResult(
        clicks_table,
        VersionedTable(spark, f"{folder}/loads", LOAD_REPORT_SCHEMA).write(report),
        stop_offsets.rows > 0,
    )


def load_stdout_lines(lines: DataFrame, folder: str) -> StdoutTables:
    """Load deduplicated click lines partitioned by event date, and quarantine malformed lines with their text.

    For all other lines only the ID and site are stored, so that every line is accounted for.
    """
    spark = lines.sparkSession
    click_schema = (
        "line_id bigint, site string, event_time timestamp, click_day date, url string"
    )
    tables = StdoutTables(
        ParquetTable(spark, f"{folder}/clicks", click_schema, ("click_day",)),
        ParquetTable(spark, f"{folder}/quarantine", TABLE_SCHEMAS["stdout_lines"]),
        ParquetTable(spark, f"{folder}/others", "line_id bigint, site string"),
    )
    parsed = parse_stdout_lines(Deduplicator(["line_id"], tables).unseen(lines))
    with_day = parsed.withColumn("click_day", utc_day("event_time"))
    route_to_tables(
        {"click": tables.clicks, "damaged": tables.quarantine, "other": tables.others},
        with_day,
        col("status"),
    )
    return tables


def load_web_requests(requests: DataFrame, path: str) -> ParquetTable:
    """Load deduplicated web requests, partitioned by UTC day. Reloading a log is idempotent."""
    table = ParquetTable(
        requests.sparkSession,
        path,
        f"{TABLE_SCHEMAS['web_requests']}, request_day date",
        ("request_day",),
    )
    append_new_rows(
        table,
        requests.withColumn("request_day", utc_day("requested_at")),
        ["request_id"],
    )
    return table


def load_lookup_lines(
    lines: DataFrame, folder: str, view: str = LOOKUP_ENTRIES_VIEW
) -> LookupTables:
    """Load lookup snapshot entries and malformed lines, and register the entries as the temp view `view`."""
    spark = lines.sparkSession
    tables = LookupTables(
        ParquetTable(
            spark,
            f"{folder}/entries",
            "line_id bigint, published_at timestamp, url string",
        ),
        ParquetTable(spark, f"{folder}/malformed", TABLE_SCHEMAS["lookup_file_lines"]),
    )
    parsed = parse_lookup_lines(Deduplicator(["line_id"], tables).unseen(lines))
    route_to_tables(
        {"entry": tables.entries, "malformed": tables.malformed}, parsed, col("status")
    )
    tables.entries.read().createOrReplaceTempView(view)
    return tables


def publish_clicks(
    history: DataFrame, topic: Topic, folder: str, partitions: int = CLICK_PARTITIONS
) -> DataFrame:
    """Publish stored clicks to the click topic. Not idempotent: every call sends them again.

    Rows that cannot be encoded are written to `unpublished` in `folder` and returned.
    """
    unpublished_table = VersionedTable(
        history.sparkSession, f"{folder}/unpublished", TABLE_SCHEMAS["click_history"]
    )
    unpublished_df = unpublished_table.write(history.filter(~is_publishable()))
    topic.send(click_records(history.filter(is_publishable()), partitions=partitions))
    return unpublished_df
