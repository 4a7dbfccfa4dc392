"""Consumers of the two result topics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, format_string, lit, when

from clickmill.operators.joins import materialize_table
from clickmill.operators.positions import get_latest_commits
from clickmill.operators.results import decode_results, decode_payload_text
from clickmill.sinks.console import Printer, print_lines
from clickmill.sinks.ledger import Deduplicator
from clickmill.sinks.tables import ParquetTable, route_to_tables
from clickmill.sinks.versions import VersionedTable
from clickmill.sources.schemas import (
    RESULT_RECORD_SCHEMA,
    RESULT_RECORD_KEY,
    TABLE_SCHEMAS,
)
from clickmill.sources.topics import COUNTS_TOPIC, RESULT_TOPICS, TOTAL_TOPIC
from clickmill.storage import checkpoint_frame
from clickmill.streaming.job import StreamJob

# The consumer group that reads the result topics.
RESULT_GROUP = "1"

_RECORD_POSITION_SCHEMA = "topic string, partition_no bigint, record_offset bigint"
PAYLOAD_SCHEMA = f"{_RECORD_POSITION_SCHEMA}, payload string, bad_text boolean"

_TOPIC_PARTITION_COLUMNS = ["topic", "partition_no"]


class GroupTail(NamedTuple):
    payloads: ParquetTable
    positions: VersionedTable


class ResultTables(NamedTuple):
    counts: ParquetTable
    totals: ParquetTable
    quarantine: ParquetTable


class CommitStore:
    """Store the latest committed offset per consumer group and partition, using the `offset_commits` schema.

    Supports only one group member at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionedTable(spark, path, TABLE_SCHEMAS["offset_commits"])

    def read(self) -> DataFrame:
        return self._versions.latest()

    def commit(self, commits: DataFrame) -> None:
        self._versions.write(_upsert_commits(self.read(), commits))
        self._versions.discard_before(self._versions.numbers[-1] - 1)


def tail_results(
    job: StreamJob, records: DataFrame, printer: Printer = print_lines
) -> ParquetTable:
    """Print the payload of every result record and store the printed payloads in a table."""
    table = job.table("payloads", PAYLOAD_SCHEMA)

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        printer(_format_output_lines(table.put_batch(batch_df, batch_id)))

    job.for_each_batch("payloads", decode_payload_text(records), print_batch)
    return table


def tail_results_as_group(
    job: StreamJob,
    records: DataFrame,
    commits: DataFrame,
    group: str,
    printer: Printer = print_lines,
    present: DataFrame | None = None,
    store: CommitStore | None = None,
) -> GroupTail:
    """Resume from a consumer group's committed offsets and print each unread result record once.

    The job starts at the group's latest `commits`. A partition without a commit starts at its end offset in
    `present`, which defaults to the first micro-batch. Partitions that appear later are read from the beginning.
    The job tracks its own offsets and commits those of printed records to the group's `store`. As on a broker,
    a partition's offsets must not decrease between micro-batches, except for redelivered records.
    """
    offsets_table = VersionedTable(
        job.spark, job.path("positions"), TABLE_SCHEMAS["offset_commits"]
    )
    tail = GroupTail(job.table("payloads", PAYLOAD_SCHEMA), offsets_table)
    committed_offsets = get_latest_commits(
        commits.filter(
            (col("consumer_group") == group) & col("topic").isin(*RESULT_TOPICS)
        )
    )

    # Version n of the offsets table holds the starting offsets of micro-batch n.
    def initialize_offsets(present: DataFrame) -> None:
        default_offsets = _ends(present, group).join(
            committed_offsets, _TOPIC_PARTITION_COLUMNS, "left_anti"
        )
        tail.positions.write(
            default_offsets.unionByName(
                committed_offsets.withColumn("committed_at", current_timestamp())
            ),
            0,
        )

    def consume_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not tail.positions.numbers:
            initialize_offsets(batch_df)
        start_offsets = materialize_table(tail.positions.latest(before=batch_id + 1))
        joined_df = batch_df.join(
            start_offsets.joinable, _TOPIC_PARTITION_COLUMNS, "left"
        )
        unread_df = joined_df.filter(
            "next_offset IS NULL OR record_offset >= next_offset"
        ).select(*batch_df.columns)
        delivered_df = tail.payloads.put_batch(unread_df.distinct(), batch_id)
        printer(_format_output_lines(delivered_df))
        end_offsets = checkpoint_frame(_ends(delivered_df, group))
        if store:
            store.commit(end_offsets)
        tail.positions.write(
            _upsert_commits(start_offsets.frame, end_offsets), batch_id + 1
        )
        tail.positions.discard_before(batch_id)

    if present is not None and not tail.positions.numbers:
        initialize_offsets(decode_payload_text(present))
    job.for_each_batch("payloads", decode_payload_text(records), consume_batch)
    return tail


def load_results(job: StreamJob, records: DataFrame) -> ResultTables:
    """Deduplicate result records, store typed counts and totals, and quarantine the rest with their raw bytes."""
    tables = ResultTables(
        job.table(
            "counts",
            f"{_RECORD_POSITION_SCHEMA}, record_ts timestamp, url string, n bigint",
        ),
        job.table(
            "totals", f"{_RECORD_POSITION_SCHEMA}, record_ts timestamp, n bigint"
        ),
        job.table("quarantine", RESULT_RECORD_SCHEMA),
    )
    deduplicator = Deduplicator(RESULT_RECORD_KEY, tables)

    def route_batch(batch_df: DataFrame, _: int) -> None:
        tables_by_route = {
            COUNTS_TOPIC: tables.counts,
            TOTAL_TOPIC: tables.totals,
            "unreadable": tables.quarantine,
        }
        route = when(col("readable"), col("topic")).otherwise("unreadable")
        route_to_tables(
            tables_by_route, decode_results(deduplicator.unseen(batch_df)), route
        )

    job.for_each_batch(
        "results", records.filter(col("topic").isin(*RESULT_TOPICS)), route_batch
    )
    return tables


def _ends(records: DataFrame, group: str) -> DataFrame:
    """Return the offset commits that mark `records` as consumed by `group`."""
    end_offsets = records.groupBy(*_TOPIC_PARTITION_COLUMNS).agg(
        (F.max("record_offset") + 1).alias("next_offset")
    )
    return end_offsets.withColumns(
        {"consumer_group": lit(group), "committed_at": current_timestamp()}
    )


def _upsert_commits(commits: DataFrame, updates: DataFrame) -> DataFrame:
    return updates.unionByName(
        commits.join(
            updates, ["consumer_group", *_TOPIC_PARTITION_COLUMNS], "left_anti"
        )
    )


def _format_output_lines(payloads: DataFrame) -> DataFrame:
    error_message = format_string(
        "payload is not UTF-8: topic %s, partition %s, offset %s", *RESULT_RECORD_KEY
    )
    return payloads.select(
        when(col("bad_text"), error_message).otherwise(col("payload")).alias("line")
    )
