"""Test that sink tables handle repeated writes idempotently and recover from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickmill.operators.offsets import count_distinct_offsets
from clickmill.sinks.ledger import Deduplicator, append_new_rows
from clickmill.sinks.revisions import PartitionRedoLog
from clickmill.sinks.tables import ParquetTable
from clickmill.sinks.versions import (
    UpsertTable,
    VersionedTable,
    list_superseded_folders,
)
from tests.support import get_parquet_mtimes, frame, collect_sorted_rows

PAIRS_SCHEMA = "part int, n bigint"


def sums(rows):
    return rows.groupBy("part").agg(F.sum("n").alias("n"))


def test_table_is_empty_before_first_write(spark, folder):
    df = ParquetTable(spark, f"{folder}/absent", PAIRS_SCHEMA).read()
    assert df.dtypes == [("part", "int"), ("n", "bigint")]
    assert df.isEmpty()


def test_replace_partitions_preserves_other_partitions(spark, folder):
    table = ParquetTable(spark, folder, PAIRS_SCHEMA, ("part",))
    table.append(frame(spark, PAIRS_SCHEMA, [(1, 1), (2, 2)]))
    original_mtimes = get_parquet_mtimes(f"{folder}/part=1")
    table.replace_partitions(frame(spark, PAIRS_SCHEMA, [(2, 20), (3, 30)]))
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 20), (3, 30)]
    assert get_parquet_mtimes(f"{folder}/part=1") == original_mtimes


def test_replace_partitions_rejects_unpartitioned_table(spark, folder):
    with pytest.raises(ValueError, match="not partitioned"):
        ParquetTable(spark, folder, PAIRS_SCHEMA).replace_partitions(
            frame(spark, PAIRS_SCHEMA, [])
        )


def test_replayed_batch_overwrites_only_its_own_output(spark, folder):
    table = ParquetTable(spark, folder, PAIRS_SCHEMA)
    for batch_id, rows in [(0, [(1, 1)]), (1, [(1, 2)]), (1, [(1, 2)]), (2, [])]:
        assert (
            collect_sorted_rows(
                table.put_batch(frame(spark, PAIRS_SCHEMA, rows), batch_id)
            )
            == rows
        )
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 2)]


@pytest.mark.parametrize("restarts", [False, True])
def test_deduplicator_emits_each_key_once_regardless_of_arrival_order(
    spark, folder, restarts
):
    table = ParquetTable(spark, folder, PAIRS_SCHEMA)
    batches = [
        [(0, 50), (0, 50), (0, 52), (1, 7)],
        [(0, 53), (2, 90)],
        [(0, 51), (0, 52), (1, 7), (1, 8)],
        [],
        [(0, 1), (2, 90), (3, 1)],
        [(0, 1), (3, 1), (1, 8)],
    ]
    deduplicator = Deduplicator(["part", "n"], [table])
    for rows in batches:
        deduplicator = (
            Deduplicator(["part", "n"], [table]) if restarts else deduplicator
        )
        table.append(deduplicator.unseen(frame(spark, PAIRS_SCHEMA, rows)))
    assert collect_sorted_rows(table.read()) == sorted(
        {row for rows in batches for row in rows}
    )


def test_deduplicator_skips_join_when_offsets_only_increase(spark, folder):
    table = ParquetTable(spark, folder, PAIRS_SCHEMA)
    append_new_rows(table, frame(spark, PAIRS_SCHEMA, [(0, 1), (1, 9)]), ["part", "n"])
    next_batch_df = frame(spark, PAIRS_SCHEMA, [(0, 2), (1, 10)])
    assert Deduplicator(["part", "n"], [table]).unseen(next_batch_df) is next_batch_df


def test_rewind_of_many_partitions_with_distant_offsets_appends_only_new_rows(
    spark, folder
):
    table = ParquetTable(spark, f"{folder}/table", PAIRS_SCHEMA)
    for deltas in ((0, 2), (1, 2, 3)):
        rows = [
            (part, part * 10**9 + delta) for part in range(1000) for delta in deltas
        ]
        append_new_rows(table, frame(spark, PAIRS_SCHEMA, rows), ["part", "n"])
    assert collect_sorted_rows(table.read()) == [
        (part, part * 10**9 + delta) for part in range(1000) for delta in range(4)
    ]


def test_append_new_rows_rejects_null_offset(spark, folder):
    with pytest.raises(PySparkException, match="without n"):
        append_new_rows(
            ParquetTable(spark, f"{folder}/table", PAIRS_SCHEMA),
            frame(spark, PAIRS_SCHEMA, [(0, None)]),
            ["part", "n"],
        )


def test_count_distinct_offsets_rejects_null_offset(spark):
    with pytest.raises(PySparkException, match="without record_offset"):
        count_distinct_offsets(
            frame(spark, "partition_no bigint, record_offset bigint", [(0, None)]), []
        ).collect()


def test_failed_version_write_is_not_visible_to_readers(spark, folder):
    VersionedTable(spark, folder, PAIRS_SCHEMA).write(
        frame(spark, PAIRS_SCHEMA, [(1, 1)])
    )
    with pytest.raises(PySparkException):
        VersionedTable(spark, folder, PAIRS_SCHEMA).write(
            spark.range(1).selectExpr("1 AS part", "1 / id AS n")
        )
    assert collect_sorted_rows(
        VersionedTable(spark, folder, PAIRS_SCHEMA).latest()
    ) == [(1, 1)]


def test_discard_before_removes_only_versions_from_current_run(spark, folder):
    VersionedTable(spark, folder, PAIRS_SCHEMA).write(
        frame(spark, PAIRS_SCHEMA, [(0, 0)])
    )
    table = VersionedTable(spark, folder, PAIRS_SCHEMA)
    for version in (1, 2):
        table.write(frame(spark, PAIRS_SCHEMA, [(0, version)]))
    table.discard_before(2)
    assert VersionedTable(spark, folder, PAIRS_SCHEMA).numbers == [0, 2]
    assert len(list(Path(folder).glob("v*"))) == 2


def test_upserts_apply_once_across_replays_restarts_and_compactions(spark, folder):
    table = UpsertTable(spark, folder, PAIRS_SCHEMA, sums, max_pending=1)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5):
        table = (
            UpsertTable(spark, folder, PAIRS_SCHEMA, sums, max_pending=1)
            if batch_id == 2
            else table
        )
        table.upsert(frame(spark, PAIRS_SCHEMA, [(0, 1), (batch_id % 2, 10)]), batch_id)
    assert collect_sorted_rows(
        UpsertTable(spark, folder, PAIRS_SCHEMA, sums).read()
    ) == [(0, 36), (1, 30)]
    with pytest.raises(ValueError, match="checkpoint reset"):
        table.upsert(frame(spark, PAIRS_SCHEMA, []), 0)


def test_superseded_folders_from_earlier_runs_are_listed_and_not_read(spark, folder):
    for batch_id in range(5):
        UpsertTable(spark, folder, PAIRS_SCHEMA, sums, max_pending=1).upsert(
            frame(spark, PAIRS_SCHEMA, [(0, 1)]), batch_id
        )
    superseded = list_superseded_folders(spark, folder)
    assert [Path(path).name[:2] for path in superseded] == ["v0", "v1"]
    input_files = UpsertTable(spark, folder, PAIRS_SCHEMA, sums).read().inputFiles()
    assert input_files and not any(
        path in file for path in superseded for file in input_files
    )


def test_redo_log_recovers_interrupted_partition_overwrite(spark, folder, monkeypatch):
    table = ParquetTable(spark, f"{folder}/table", PAIRS_SCHEMA, ("part",))
    table.append(frame(spark, PAIRS_SCHEMA, [(1, 1), (1, 2), (2, 5)]))

    def drop_partition_and_fail(*_):
        Path(table.path, "part=1").rename(Path(folder, "lost"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace_partitions", drop_partition_and_fail)
        PartitionRedoLog(table).apply(sums(table.read().filter("part = 1")))
    PartitionRedoLog(table).recover()
    assert collect_sorted_rows(table.read()) == [(1, 3), (2, 5)]


def test_redo_log_removes_staged_files_after_apply(spark, folder):
    table = ParquetTable(spark, folder, PAIRS_SCHEMA, ("part",))
    table.append(frame(spark, PAIRS_SCHEMA, [(1, 1)]))
    for _ in range(2):
        PartitionRedoLog(table).apply(table.read().selectExpr("part", "n * 3 AS n"))
    assert collect_sorted_rows(table.read()) == [(1, 9)]
    assert PartitionRedoLog(table).newest == 1
    assert not list(Path(folder, "_revisions").rglob("*.parquet"))
