"""Tests for rate-limited backlog processing and archive compaction in long-running streams."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from clickmill.batch import compaction
from clickmill.batch.compaction import compact_archive, list_hourly_partitions
from clickmill.operators.decode import decode_clicks
from clickmill.operators.results import decode_results
from clickmill.operators.windows import Windows
from clickmill.plans.ingest import click_archive_compaction
from clickmill.plans.windows import click_backlog_catchup
from clickmill.sinks.archive import ArchiveWriter, archive_table
from clickmill.sources.segments import stream_segments, write_segments
from clickmill.sources.tables import read_table
from clickmill.sources.topics import FolderTopic, KafkaTopic
from clickmill.streaming.job import backlog_run
from clickmill.streaming.windows import (
    WindowOptions,
    process_backlog,
    publish_wall_clock_counts,
)
from tests.support import (
    make_arrow_table,
    timestamp_at,
    get_parquet_mtimes,
    frame,
    record,
    collect_sorted_rows,
    write_tables,
)

SECONDS_PER_HOUR = 3600
ONE_SECOND_WINDOW_OPTIONS = WindowOptions(Windows(count=1))


def test_rate_limited_backlog_spans_multiple_wall_clock_windows_without_data_loss(
    spark, folder
):
    clicks_topic, counts_topic = (
        FolderTopic(spark, name, f"{folder}/{name}") for name in ("clicks", "counts")
    )
    for batch_size in (1, 2, 3):
        clicks_topic.send(
            frame(spark, "click_records", [record(0)] * batch_size).coalesce(1)
        )
    with backlog_run(spark, folder) as job:
        publish_wall_clock_counts(
            job,
            decode_clicks(clicks_topic.stream(max_records=1)),
            counts_topic,
            ONE_SECOND_WINDOW_OPTIONS,
        )
    counts_by_window = dict(
        collect_sorted_rows(decode_results(counts_topic.read()), "record_ts", "n")
    )
    assert sorted(counts_by_window.values()) == [1, 2, 3]


def test_kafka_topic_sets_max_offsets_per_trigger(spark):
    assert (
        KafkaTopic(spark, "clicks", "broker:9092").stream_options(500)[
            "maxOffsetsPerTrigger"
        ]
        == "500"
    )


@pytest.mark.parametrize("limit", [4, 30])
def test_segments_respect_size_limit_preserve_offset_order_and_colocate_duplicates(
    spark, folder, limit
):
    partition_sizes = {
        0: 150,
        1: 37,
        **{partition: partition % 3 + 1 for partition in range(2, 20)},
    }
    rows = [
        record(7 * i - 70, partition=partition)
        for partition, size in partition_sizes.items()
        for i in range(size)
    ]
    write_segments(
        frame(spark, "click_records", rows + rows[::5]), f"{folder}/log", limit
    )
    actual = collect_sorted_rows(
        spark.read.parquet(f"{folder}/log"), "partition_no", "record_offset", "segment"
    )
    assert len(actual) == len(rows + rows[::5]) and len(set(actual)) == len(rows)
    assert actual == sorted(actual, key=lambda row: (row[0], row[2], row[1]))
    assert max(Counter(segment for *_, segment in set(actual)).values()) <= limit
    segment_sizes = Counter(
        segment for partition, _, segment in set(actual) if partition == 0
    ).values()
    assert max(segment_sizes) - min(segment_sizes) <= 1 and len(segment_sizes) == -(
        -len(rows) // limit
    )


def test_process_backlog_resumes_without_losing_or_duplicating_batches(spark, folder):
    rows = [record(offset, partition=offset % 2) for offset in range(5)] + [
        record(5, partition=1, record_value=None)
    ]
    write_segments(frame(spark, "click_records", rows), f"{folder}/log", 2)
    counts_topic = FolderTopic(spark, "counts", f"{folder}/counts")
    for _ in range(2):
        with backlog_run(spark, folder) as job:
            progress_table = process_backlog(
                job,
                stream_segments(spark, f"{folder}/log"),
                counts_topic,
                ONE_SECOND_WINDOW_OPTIONS,
            )
        for commit_file in Path(folder).glob("checkpoints/catch_up/commits/*2*"):
            commit_file.unlink()
    expected = [
        (offset // 2 + 1, offset % 2, offset, offset, 1, int(offset < 5))
        for offset in range(6)
    ]
    assert collect_sorted_rows(progress_table.read()) == expected
    assert [
        n
        for _, n in collect_sorted_rows(
            decode_results(counts_topic.read()), "record_ts", "n"
        )
    ] == [2, 2, 1]
    assert collect_sorted_rows(
        spark.read.parquet(job.path("rejected")), "record_offset", "reason"
    ) == [(5, "no_value")]


def test_each_batch_reports_remaining_backlog(spark, folder):
    write_tables(
        folder, click_records=[record(offset) for offset in [*range(120), 119]]
    )
    assert collect_sorted_rows(click_backlog_catchup(spark, folder)) == [
        (1, 0, 0, 59, 60, 60, 61),
        (2, 0, 60, 119, 61, 61, 0),
    ]


def test_compacts_each_hour_except_latest_to_one_file(spark, folder):
    times = [
        -1,
        -1,
        -61,
        -SECONDS_PER_HOUR,
        0,
        2 * SECONDS_PER_HOUR,
        2 * SECONDS_PER_HOUR + 60,
    ]
    rows = [
        record(0, received=time, record_value=b"ab" if time else None) for time in times
    ]
    actual = collect_sorted_rows(
        click_archive_compaction(spark, write_tables(folder, click_records=rows)).drop(
            "stored_bytes"
        )
    )
    assert actual == [
        (-SECONDS_PER_HOUR, True, 4, 8, 3, 1),
        (0, True, 1, 0, 1, 1),
        (2 * SECONDS_PER_HOUR, False, 2, 4, 2, 2),
    ]


def test_compacts_pre_epoch_hours_and_skips_null_timestamps(spark, folder):
    archive = archive_table(spark, folder)
    before_1970 = -timestamp_at(0).timestamp() - SECONDS_PER_HOUR
    assert compact_archive(archive).isEmpty()
    rows = [
        record(0, received_at=None),
        record(0, received=before_1970, record_value=None),
        record(0),
    ]
    for batch_id in range(2):
        ArchiveWriter(archive).add(
            frame(spark, "click_records", rows).coalesce(1), batch_id
        )
    partitions_before = collect_sorted_rows(
        compact_archive(archive), "hour_start", "is_over", "files"
    )
    assert partitions_before == [(None, None, 2), (before_1970, True, 2), (0, False, 2)]
    assert collect_sorted_rows(
        list_hourly_partitions(archive), "hour_start", "files"
    ) == [(None, 2), (before_1970, 1), (0, 2)]
    assert archive.read().count() == 6


@pytest.fixture
def archive(spark, folder):
    """Build an archive with three two-file hours and one single-file hour. The second batch is submitted twice."""
    table = archive_table(spark, folder)
    for batch_id, hours in [(0, range(4)), (1, range(1, 4)), (1, range(1, 4))]:
        rows = [record(batch_id, received=hour * SECONDS_PER_HOUR) for hour in hours]
        ArchiveWriter(table).add(
            frame(spark, "click_records", rows * 2).coalesce(1), batch_id
        )
    return table


def test_listing_partitions_does_not_read_file_contents(archive):
    for file in get_parquet_mtimes(archive.path):
        # Deliberately corrupt the file so that any attempt to read its rows would fail.
        file.write_bytes(b"x" * 100)
    actual = collect_sorted_rows(
        list_hourly_partitions(archive), "hour_start", "files", "stored_bytes"
    )
    assert actual == [
        (0, 1, 100),
        (SECONDS_PER_HOUR, 2, 200),
        (2 * SECONDS_PER_HOUR, 2, 200),
        (3 * SECONDS_PER_HOUR, 2, 200),
    ]


def test_compaction_recovers_from_interruption_and_is_idempotent(archive, monkeypatch):
    rows_before = sorted(archive.read().collect())
    single_file_hour_mtimes = get_parquet_mtimes(
        f"{archive.path}/received_day=2025-04-01/received_hour=0"
    )
    allowed_moves = [compaction.move] * 3
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(compaction, "move", lambda *paths: allowed_moves.pop()(*paths))
        compact_archive(archive)
    compact_archive(archive)
    mtimes = get_parquet_mtimes(archive.path)
    compact_archive(archive)
    assert (
        single_file_hour_mtimes.items() <= mtimes.items()
        and get_parquet_mtimes(archive.path) == mtimes
    )
    assert len(rows_before) == 14 and sorted(archive.read().collect()) == rows_before
    assert collect_sorted_rows(
        list_hourly_partitions(archive), "received_hour", "files"
    ) == [(0, 1), (1, 1), (2, 1), (3, 2)]


def test_compaction_keeps_original_files_when_verification_fails(archive, monkeypatch):
    mtimes = get_parquet_mtimes(archive.path)
    monkeypatch.setattr(
        compaction,
        "archive_table",
        lambda spark, path: archive_table(spark, f"{path}/lost"),
    )
    with pytest.raises(RuntimeError, match="differ"):
        compact_archive(archive)
    assert get_parquet_mtimes(archive.path) == mtimes


def test_highly_compressed_hour_is_sorted_across_tasks_and_written_as_one_file(
    spark, folder, monkeypatch
):
    archive = archive_table(spark, folder)
    n_rows = 20_000
    # Synthetic payload: the hour takes 160 MB in memory but compresses to almost nothing on disk.
    large_record_df = frame(
        spark, "click_records", [record(0, record_value=b"x" * 8000)]
    ).drop("record_offset")
    offsets_df = spark.range(n_rows, numPartitions=4).select(
        (col("id") * 7 % n_rows).alias("record_offset")
    )
    ArchiveWriter(archive).add(offsets_df.crossJoin(broadcast(large_record_df)), 0)
    ArchiveWriter(archive).add(
        frame(spark, "click_records", [record(n_rows, received=SECONDS_PER_HOUR)]), 1
    )
    rows_per_task = []
    original_sort = DataFrame.sortWithinPartitions

    def spy_sort(df, *sort_cols):
        rows_per_task.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(DataFrame, "sortWithinPartitions", spy_sort)
    compact_archive(archive)
    assert sum(rows_per_task) == n_rows and max(rows_per_task) < n_rows / 2
    (file,) = get_parquet_mtimes(f"{folder}/received_day=2025-04-01/received_hour=0")
    assert pq.read_table(file, columns=["record_offset"])[
        "record_offset"
    ].to_pylist() == list(range(n_rows))


def test_compaction_write_stage_does_not_sort(spark, archive, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        statement = "EXPLAIN INSERT INTO compacted_hours SELECT * FROM {rows}"
        plans.append(spark.sql(statement, rows=writer._df).first().plan)
        original_write(writer, path)

    table_clauses = f"USING parquet PARTITIONED BY (received_day, received_hour) LOCATION '{archive.path}'"
    spark.sql(f"CREATE TABLE compacted_hours ({archive.schema}) {table_clauses}")
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    try:
        compact_archive(archive)
    finally:
        spark.sql("DROP TABLE compacted_hours")
    (last_stage,) = [plan.partition("Exchange")[0] for plan in plans]
    assert "WriteFiles" in last_stage and "Sort" not in last_stage


def test_large_batch_is_archived_in_small_splits_and_session_conf_is_preserved(
    spark, folder, setting
):
    setting("spark.sql.files.minPartitionNum", "1")
    # Synthetic payloads: 40 MB of incompressible random bytes.
    rows = [
        record(offset, record_value=random.Random(offset).randbytes(100_000))
        for offset in range(400)
    ]
    pq.write_table(
        make_arrow_table("click_records", rows),
        f"{folder}/click_records.parquet",
        row_group_size=20,
    )
    archive = archive_table(spark, f"{folder}/archive")
    records_df = read_table(spark, folder, "click_records")
    original_conf = spark.conf.getAll
    ArchiveWriter(archive).add(records_df, 0)
    assert len(get_parquet_mtimes(archive.path)) == 2 and archive.read().count() == len(
        rows
    )
    assert spark.conf.getAll == original_conf
