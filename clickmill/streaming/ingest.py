"""Streaming jobs that ingest the click stream into tables or produce records to it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds, when

from clickmill.operators.decode import inspect_records
from clickmill.operators.encode import click_records
from clickmill.operators.joins import MaterializedTable
from clickmill.operators.lines import parse_stdout_lines
from clickmill.operators.lists import join_clicks_to_lookup
from clickmill.sinks.archive import ArchiveWriter, archive_table
from clickmill.sinks.ledger import Deduplicator
from clickmill.sinks.tables import ParquetTable, route_to_tables
from clickmill.sources.schemas import (
    CLICK_SCHEMA,
    CLICK_RECORD_KEY,
    RECORD_SCHEMA,
    REJECTED_RECORD_SCHEMA,
)
from clickmill.sources.topics import Topic
from clickmill.storage import cached
from clickmill.streaming.job import StreamJob


class ValidatedClicks(NamedTuple):
    clicks: ParquetTable
    quarantine: ParquetTable


def archive_records(job: StreamJob, records: DataFrame) -> ParquetTable:
    """Archive every raw record, partitioned by the UTC day and hour it was received.

    Replay the archive with a `FolderTopic` on the table's path. Records arrive in order of receipt, so each
    task writes to few partitions and no shuffle is needed.
    """
    archive = archive_table(job.spark, job.path("archive"))
    job.for_each_batch("archive", records, ArchiveWriter(archive).add)
    return archive


def store_records_once(job: StreamJob, records: DataFrame) -> ParquetTable:
    """Deduplicate an at-least-once stream into a table, even if the source offsets are rewound."""
    table = job.table("records", RECORD_SCHEMA)
    deduplicator = Deduplicator(CLICK_RECORD_KEY, [table])
    job.for_each_batch(
        "records",
        records,
        lambda batch_df, _: table.append(deduplicator.unseen(batch_df)),
    )
    return table


def validate_records(job: StreamJob, records: DataFrame) -> ValidatedClicks:
    """Deduplicate records, store valid clicks decoded, and quarantine the rest with their raw bytes and reason."""
    tables = ValidatedClicks(
        job.table("clicks", CLICK_SCHEMA),
        job.table("quarantine", REJECTED_RECORD_SCHEMA),
    )
    deduplicator = Deduplicator(CLICK_RECORD_KEY, tables)

    def route_batch(batch_df: DataFrame, _: int) -> None:
        route = when(col("reason").isNull(), "clicks").otherwise("quarantine")
        route_to_tables(
            tables._asdict(), inspect_records(deduplicator.unseen(batch_df)), route
        )

    job.for_each_batch("validation", records, route_batch)
    return tables


def pass_listed_clicks(
    job: StreamJob, clicks: DataFrame, lookup: MaterializedTable
) -> ParquetTable:
    """Join clicks to the lookup table on url and append one row per matching lookup entry."""
    matched_df = join_clicks_to_lookup(clicks, lookup).select(
        *CLICK_RECORD_KEY, "url", "event_time"
    )
    return job.append("listed_clicks", matched_df)


def forward_stdout_clicks(job: StreamJob, lines: DataFrame, topic: Topic) -> None:
    """Parse clicks from application stdout and publish them to the click topic, deduplicated by line id.

    Each record carries its region and source line in the `site` and `line_id` headers. Forwarded line ids
    are stored in a table because a log shipper may redeliver a line at any later time.
    """
    forwarded_table = job.table("forwarded_lines", "line_id bigint")
    deduplicator = Deduplicator(["line_id"], [forwarded_table])

    def forward_batch(batch_df: DataFrame, batch_id: int) -> None:
        clicks = parse_stdout_lines(deduplicator.unseen(batch_df)).filter(
            col("event_time").isNotNull()
        )
        with cached(
            clicks.select("line_id", "site", "url", "event_time")
        ) as new_clicks:
            timestamped_df = new_clicks.withColumn(
                "click_time", unix_seconds("event_time")
            )
            topic.send(
                click_records(
                    timestamped_df, {name: col(name) for name in ("site", "line_id")}
                ),
                batch_id,
            )
            forwarded_table.append(new_clicks)

    job.for_each_batch(
        "forwarding", lines.select("line_id", "site", "line_text"), forward_batch
    )
