"""Tests for batch job output, idempotent reruns and recovery from interruptions."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest

from clickmill.batch.backfill import backfill_windows, build_rollups
from clickmill.batch.daily import MergedDailyCounts, write_daily_counts
from clickmill.batch.listing import ListingPeriods
from clickmill.batch.loads import (
    load_lookup_lines,
    load_stdout_lines,
    load_until_first_invalid,
    load_web_requests,
)
from clickmill.batch.retention import ClickStore
from clickmill.operators.lists import materialize_lookup
from clickmill.sinks.revisions import PartitionRedoLog
from clickmill.sinks.tables import ParquetTable
from tests.support import (
    timestamp_at,
    get_parquet_mtimes,
    date_at,
    frame,
    make_history_row,
    record,
    make_request,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86_400


@contextmanager
def stopped_at(owner, method):
    """Simulate a crash by patching `owner.method` to raise, and assert that the block is interrupted."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, raise_interrupted)
        yield


def partitions(table):
    return sorted(path.name for path in Path(table.path).glob("*=*"))


def test_daily_counts_assign_late_clicks_to_event_date_and_rerun_overwrites_partitions(
    spark, folder
):
    late_record = record(1, time=-1, received=SECONDS_PER_DAY)
    invalid_record = record(2, record_value=None)
    first_batch = [
        record(9, "/old", -5 * SECONDS_PER_DAY),
        record(0, "/replaced"),
        invalid_record,
    ]
    second_batch = [
        record(0),
        record(0, partition=1),
        late_record,
        late_record,
        invalid_record,
    ]
    for records in (first_batch, second_batch):
        table = write_daily_counts(frame(spark, "click_records", records), folder)
    assert collect_sorted_rows(table.read()) == [
        (date_at(-5), "/old", 1),
        (date_at(-1), "/a", 1),
        (date_at(0), "/a", 2),
    ]
    assert partitions(table) == [
        "click_day=2025-03-27",
        "click_day=2025-03-31",
        "click_day=2025-04-01",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/rejected"), "record_offset", "reason"
    ) == [(2, "no_value")]


@pytest.fixture
def daily(spark, folder):
    counts = MergedDailyCounts(spark, folder)
    counts.start_from(
        frame(
            spark,
            "click_history",
            [
                make_history_row(-SECONDS_PER_DAY),
                make_history_row(0),
                make_history_row(0, "/kept"),
            ],
        )
    )
    return counts


def test_merge_counts_each_record_once_and_rewrites_only_affected_partitions(
    spark, folder, daily
):
    unaffected_mtimes = get_parquet_mtimes(
        f"{daily.table.path}/click_day={date_at(-1)}"
    )
    first_batch = [record(0), record(0), record(1, "/new")]
    daily.merge(frame(spark, "click_records", first_batch))
    mtimes_after_first_merge = get_parquet_mtimes(daily.table.path)
    MergedDailyCounts(spark, folder).merge(frame(spark, "click_records", first_batch))
    assert get_parquet_mtimes(daily.table.path) == mtimes_after_first_merge
    MergedDailyCounts(spark, folder).merge(
        frame(spark, "click_records", [*first_batch, record(2), record(1, partition=1)])
    )
    assert collect_sorted_rows(daily.table.read()) == [
        (date_at(-1), "/a", 1, 0, "kept"),
        (date_at(0), "/a", 4, 3, "updated"),
        (date_at(0), "/kept", 1, 0, "kept"),
        (date_at(0), "/new", 1, 1, "inserted"),
    ]
    assert unaffected_mtimes.items() <= get_parquet_mtimes(folder).items()


@pytest.mark.parametrize(
    ("owner", "method"),
    [(PartitionRedoLog, "apply"), (ParquetTable, "replace_partitions")],
)
def test_interrupted_merge_is_completed_by_next_run(
    spark, folder, daily, owner, method
):
    with stopped_at(owner, method):
        daily.merge(frame(spark, "click_records", [record(0)]))
    MergedDailyCounts(spark, folder).merge(
        frame(spark, "click_records", [record(0), record(1, time=-SECONDS_PER_DAY)])
    )
    assert collect_sorted_rows(
        daily.table.read().filter("url = '/a'"), "clicks", "added"
    ) == [(2, 1), (2, 1)]
    with pytest.raises(ValueError, match="already holds"):
        daily.start_from(frame(spark, "click_history", []))


def test_retention_rolls_up_expired_days_idempotently_after_interruption(spark, folder):
    store = ClickStore(spark, folder)
    expired_rows = [
        make_history_row(-28 * SECONDS_PER_DAY + 5, url)
        for url in ("/a", "/a", None, None, None)
    ]
    store.put_days(
        frame(
            spark,
            "click_history",
            [
                *expired_rows,
                *[make_history_row(-27 * SECONDS_PER_DAY)] * 2,
                make_history_row(0),
            ],
        )
    )
    with stopped_at(ParquetTable, "replace_partitions"):
        store.roll_up()
    expected = [
        (date_at(-28), "rolled", 2, 5),
        (date_at(-27), "raw", 2, 2),
        (date_at(0), "raw", 1, 1),
    ]
    for _ in range(2):
        store.roll_up()
        assert collect_sorted_rows(store.inventory()) == expected


def test_backfill_partitions_by_window_start_date_and_is_idempotent(spark, folder):
    history_df = frame(spark, "click_history", [make_history_row(1)])
    lookup = materialize_lookup(frame(spark, "url_lookup", [("/a",)]))
    for _ in range(2):
        tables = backfill_windows(history_df, lookup, folder)
    assert collect_sorted_rows(tables.totals.read()) == [
        (-5, 5, 1, date_at(-1)),
        (0, 10, 1, date_at(0)),
    ]
    assert [table.read().count() for table in tables] == [1, 2, 1]


@pytest.mark.parametrize("by_range", [True, False])
def test_incremental_backfill_matches_full_run_and_preserves_other_partitions(
    spark, folder, by_range
):
    times = [
        -5 * SECONDS_PER_DAY + 100,
        100,
        SECONDS_PER_DAY - 7,
        SECONDS_PER_DAY - 2,
        SECONDS_PER_DAY + 2,
        SECONDS_PER_DAY + 100,
    ]
    lookup = materialize_lookup(frame(spark, "url_lookup", [("/a",)]))

    def backfill_day(day_offset):
        clicks = [
            make_history_row(time)
            for time in times
            if by_range or time // SECONDS_PER_DAY == day_offset
        ]
        date_range = (date_at(day_offset), date_at(day_offset)) if by_range else None
        return backfill_windows(
            frame(spark, "click_history", clicks), lookup, folder, days=date_range
        )

    backfill_day(-5)
    distant_day_mtimes = get_parquet_mtimes(folder)
    backfill_day(0)
    previous_day_mtimes = get_parquet_mtimes(folder)
    tables = backfill_day(1)
    assert (
        previous_day_mtimes if by_range else distant_day_mtimes
    ).items() <= get_parquet_mtimes(folder).items()
    expected_totals = Counter(
        time // 5 * 5 - shift for time in times for shift in (0, 5)
    )
    assert collect_sorted_rows(tables.totals.read(), "window_start", "total") == sorted(
        expected_totals.items()
    )
    assert collect_sorted_rows(tables.counts.read(), "window_start") == [
        (time // 5 * 5,) for time in times
    ]


def test_rollups_distinguish_null_url_from_subtotal_and_are_idempotent(spark, folder):
    for _ in range(2):
        table = build_rollups(
            frame(
                spark,
                "click_history",
                [make_history_row(0, None), make_history_row(60)],
            ),
            folder,
        )
    hourly_rows = collect_sorted_rows(
        table.read().filter("grain = 'hour'"), "all_urls", "url", "clicks"
    )
    assert hourly_rows == [(False, None, 1), (False, "/a", 1), (True, None, 2)]
    assert partitions(table) == ["grain=day", "grain=hour", "grain=minute"]


def test_strict_load_stops_each_partition_at_first_invalid_record_on_every_run(
    spark, folder
):
    invalid_records = [record(offset, record_value=b"{}") for offset in (5, 8)]
    records_df = frame(
        spark,
        "click_records",
        [record(6), *invalid_records, record(1), record(1), record(7, partition=1)],
    )
    for _ in range(2):
        result = load_until_first_invalid(records_df, folder)
        assert result.failed
        assert collect_sorted_rows(result.report) == [
            (0, 5, 1, 3, "failed"),
            (1, None, 1, 0, "failed"),
        ]
        assert collect_sorted_rows(
            result.clicks.read(), "partition_no", "record_offset"
        ) == [(0, 1), (1, 7)]


def test_strict_load_completes_when_all_records_are_valid(spark, folder):
    result = load_until_first_invalid(
        frame(spark, "click_records", [record(0)]), folder
    )
    assert not result.failed
    assert collect_sorted_rows(result.report) == [(0, None, 1, 0, "complete")]


def test_stdout_load_deduplicates_lines_and_is_idempotent(spark, folder):
    texts = ["2025-04-01T00:30:00.000+01:00 click /a", "yesterday click /a", "started"]
    lines_df = frame(
        spark,
        "stdout_lines",
        [(line_id, None, timestamp_at(0), text) for line_id, text in enumerate(texts)]
        * 2,
    )
    for _ in range(2):
        tables = load_stdout_lines(lines_df, folder)
    assert collect_sorted_rows(tables.clicks.read()) == [
        (0, None, -1800, date_at(-1), "/a")
    ]
    assert partitions(tables.clicks) == ["click_day=2025-03-31"]
    assert collect_sorted_rows(tables.quarantine.read(), "line_id", "line_text") == [
        (1, "yesterday click /a")
    ]


def test_overlapping_web_logs_are_deduplicated(spark, folder):
    for request_ids in ([1, 2, 2], [2, 3]):
        table = load_web_requests(
            frame(
                spark,
                "web_requests",
                [make_request(n, n * SECONDS_PER_DAY) for n in request_ids],
            ),
            f"{folder}/logs",
        )
    assert collect_sorted_rows(table.read(), "request_id", "request_day") == [
        (1, date_at(1)),
        (2, date_at(2)),
        (3, date_at(3)),
    ]


def test_lookup_entries_are_queryable_by_name_and_malformed_lines_keep_snapshot_time(
    spark, folder
):
    lines = [
        (1, timestamp_at(0), "/a"),
        (2, timestamp_at(0), "/a"),
        (3, timestamp_at(0), ""),
        (4, timestamp_at(9), "/a,b"),
    ]
    for _ in range(2):
        tables = load_lookup_lines(frame(spark, "lookup_file_lines", lines), folder)
    assert collect_sorted_rows(spark.sql("SELECT url FROM lookup_entries")) == [
        ("/a",),
        ("/a",),
    ]
    assert collect_sorted_rows(tables.malformed.read()) == [(4, 9, "/a,b")]


def test_listing_periods_match_for_bulk_incremental_and_replayed_snapshots(
    spark, folder
):
    snapshots = [["/a", "/a", "/b"], ["/a"], ["broken,line"], ["/a", "/b"]]
    snapshot_lines = [
        [(0, timestamp_at(time), text) for text in texts]
        for time, texts in enumerate(snapshots)
    ]
    bulk, incremental = (
        ListingPeriods(spark, f"{folder}/{name}") for name in ("at_once", "one_by_one")
    )
    bulk.merge(
        frame(
            spark,
            "lookup_file_lines",
            [line for snapshot in snapshot_lines for line in snapshot],
        )
    )
    for snapshot in [*snapshot_lines, snapshot_lines[-1], snapshot_lines[1]]:
        incremental.merge(frame(spark, "lookup_file_lines", snapshot))
    expected = [("/a", 0, 2), ("/a", 3, None), ("/b", 0, 1), ("/b", 3, None)]
    assert (
        collect_sorted_rows(bulk.read())
        == collect_sorted_rows(incremental.read())
        == expected
    )
