"""Edge-case tests for the audits, using small inputs."""

import zlib
from collections import Counter

import pytest

from clickmill.audits import content, lateness, log
from clickmill.operators.decode import decode_clicks
from clickmill.plans.audits import partition_count_tradeoff
from tests.support import (
    timestamp_at,
    to_json_bytes,
    date_at,
    frame,
    record,
    collect_sorted_rows,
    write_tables,
)

MICROSECOND = 0.000001
SECONDS_PER_HOUR = 3600


def make_click_records_df(spark, *rows):
    return frame(spark, "click_records", rows)


def test_offset_gaps_are_detected_per_partition(spark):
    rows = [record(offset, time=i) for i, offset in enumerate([62, 63, 64, 66, 2**40])]
    gaps = log.find_offset_gaps(
        make_click_records_df(spark, *rows, *rows, record(65, partition=1))
    )
    assert collect_sorted_rows(gaps) == [
        (0, 65, 65, 1, 2, 3),
        (0, 67, 2**40 - 1, 2**40 - 67, 3, 4),
    ]


def test_retry_detection_requires_new_offset_and_is_null_safe(spark):
    duplicates = [
        record(offset, record_key=None, record_value=None)
        for offset in (3, 3, 9, 2**20)
    ]
    retries = log.find_producer_retries(
        make_click_records_df(
            spark, *duplicates, record(4), record(4), record(5, partition=1)
        )
    )
    assert collect_sorted_rows(retries) == [(0, 9, 3, 2), (0, 2**20, 3, 3)]


def test_stall_exceeds_twenty_seconds_and_counts_records_with_exclusive_bounds(spark):
    stalled_rows = [
        record(offset, time=time)
        for offset, time in enumerate([0, 20, 40 + MICROSECOND, 100])
    ]
    other_partition_rows = [
        record(offset, time=time, partition=1)
        for offset, time in enumerate([20, 30, 40 + MICROSECOND])
    ]
    stalls = log.find_partition_stalls(
        make_click_records_df(
            spark, *stalled_rows, *other_partition_rows, *other_partition_rows
        )
    )
    assert collect_sorted_rows(stalls) == [
        (0, 20, 40 + MICROSECOND, 1),
        (0, 40 + MICROSECOND, 100, 0),
    ]


def test_consumer_lag_uses_latest_commit_after_offset_rewind(spark):
    commits = frame(
        spark,
        "offset_commits",
        [
            ("g", "clicks", 0, 90, timestamp_at(0)),
            ("g", "clicks", 0, 5, timestamp_at(1)),
        ],
    )
    rows = [record(offset, time=-offset) for offset in (4, 5, 5, 80)] + [
        record(7, partition=1)
    ]
    assert collect_sorted_rows(
        log.consumer_lag(commits, make_click_records_df(spark, *rows))
    ) == [
        ("g", "clicks", 0, 5, 81, 2, -80),
        ("g", "clicks", 1, None, 8, 1, 0),
    ]


def test_more_partitions_do_not_split_a_hot_key(spark, folder):
    urls = ["/hot"] * 200 + [f"/{i % 150}" for i in range(399)] + [""]
    rows = [record(offset, url) for offset, url in enumerate(urls)]
    write_tables(
        folder, click_records=[*rows, *rows[150:300], record(-1, record_key=None)]
    )
    expected = []
    for n_partitions in log.CANDIDATE_PARTITIONS:
        partition_sizes = Counter(
            [0, *(zlib.crc32(to_json_bytes(url)) % n_partitions for url in urls)]
        ).values()
        expected.append(
            (
                n_partitions,
                601,
                n_partitions - len(partition_sizes),
                max(partition_sizes),
                601 / max(partition_sizes),
            )
        )
    assert collect_sorted_rows(partition_count_tradeoff(spark, folder)) == expected
    assert all(speedup <= 3 for *_, speedup in expected)


def test_lateness_is_relative_to_preceding_clicks_in_same_partition(spark):
    rows = [
        record(0, time=100),
        record(1, time=80),
        record(2**17, time=80 - MICROSECOND),
        record(0, time=0, partition=1),
    ]
    clicks = decode_clicks(
        make_click_records_df(
            spark, record(-1, time=999, record_value=None), *rows, *rows
        )
    )
    assert collect_sorted_rows(lateness.find_late_clicks(clicks)) == [
        (0, 2**17, "/a", 80 - MICROSECOND, 100, 20_000)
    ]


@pytest.mark.parametrize(
    ("per_partition", "lost"), [(False, [2, 2, 0]), (True, [1, 0, 0])]
)
def test_per_partition_watermark_drops_fewer_clicks(spark, per_partition, lost):
    arrivals = [(0, 80), (1, 30), (1, 61), (1, 59)]
    rows = [
        record(i, "/a", time, i, partition)
        for i, (partition, time) in enumerate(arrivals)
    ]
    dropped_counts = lateness.count_dropped_by_watermark(
        make_click_records_df(spark, *rows), (0, 20, 21), per_partition=per_partition
    )
    assert [row[2] for row in collect_sorted_rows(dropped_counts)] == lost


def test_reports_closed_windows_with_incorrect_or_missing_totals(spark):
    totals = [
        (timestamp_at(start), timestamp_at(start + 10), total)
        for start, total in [(20, 1), (25, 2), (35, 1)]
    ]
    published = frame(
        spark, "window_start timestamp, window_end timestamp, total bigint", totals
    )
    clicks = decode_clicks(
        make_click_records_df(
            spark, *[record(0, time=26)] * 2, record(1, time=41), record(2, time=1)
        )
    )
    assert collect_sorted_rows(lateness.find_total_mismatches(published, clicks)) == [
        (-5, 5, 0, 1),
        (0, 10, 0, 1),
        (25, 35, 2, 1),
    ]


def test_daily_report_includes_lines_collected_exactly_at_cutoff(spark):
    text = "2025-04-02T00:30:00.000+01:00 click /a"
    lines = [
        (i, "north", timestamp_at(time), text)
        for i, time in enumerate(
            [
                24 * SECONDS_PER_HOUR,
                25 * SECONDS_PER_HOUR,
                30 * SECONDS_PER_HOUR + MICROSECOND,
            ]
        )
    ]
    completeness = lateness.daily_report_completeness(
        frame(
            spark,
            "stdout_lines",
            [*lines, *lines, (9, None, timestamp_at(0), "started")],
        )
    )
    assert collect_sorted_rows(completeness) == [
        (date_at(0), "north", 3, 2, 1, 1, 0, 30 * SECONDS_PER_HOUR + MICROSECOND)
    ]


def test_payload_profile_uses_last_duplicate_key_and_ignores_nested_fields(spark):
    payloads = [
        rb'{"a":1,"a":"1","":{"inner":[]}}',
        b'{"url":"/a","time":1}',
        b"[]",
        None,
    ]
    field_profile = content.profile_payload_fields(
        make_click_records_df(
            spark,
            *(
                record(offset, record_value=payload)
                for offset, payload in enumerate(payloads)
            ),
        )
    )
    assert collect_sorted_rows(field_profile, "member_name", "json_kind") == [
        ("", "object"),
        ("a", "string"),
        ("time", "number"),
        ("url", "string"),
    ]


def test_partition_key_is_unescaped_before_comparison_with_url(spark):
    keys = [rb'"\/a"', b' "/a" ', b'"/b"', b"7", None]
    clicks = decode_clicks(
        make_click_records_df(
            spark, *(record(offset, record_key=key) for offset, key in enumerate(keys))
        )
    )
    assert collect_sorted_rows(content.find_partition_key_violations(clicks)) == [
        ("/a", 5, 1, 2, 1)
    ]
