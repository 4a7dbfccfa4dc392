"""Test reports on small inputs, with hand-computed results for boundary conditions and tie-breaking."""

import pytest

from clickmill.plans.catalogue import discover_plans
from tests.support import (
    timestamp_at,
    to_json_bytes,
    date_at,
    make_history_row,
    record,
    make_request,
    make_result_record,
    collect_sorted_rows,
    write_tables,
)

TICK, HOUR, DAY = 0.000001, 3600, 86_400


@pytest.fixture
def report(spark, folder):
    return lambda name, **tables: collect_sorted_rows(
        discover_plans()[name](spark, write_tables(folder, **tables))
    )


def test_trending_urls_compares_two_full_weeks_and_breaks_ties_by_clicks_then_byte_order(
    report,
):
    boundary_clicks = [
        make_history_row(time, "/edge")
        for time in (-14 * DAY - TICK, -14 * DAY, -7 * DAY - TICK, -7 * DAY, -TICK, 0)
    ]
    tied_clicks = [
        make_history_row(time, url)
        for url in ("/é", "/z", "/Z")
        for time in (-DAY, -8 * DAY)
    ]
    other_clicks = [make_history_row(-DAY, "/new")] * 5
    other_clicks += [
        make_history_row(-8 * DAY, "/gone"),
        make_history_row(5, "/today"),
        make_history_row(-1, None),
    ]
    assert report(
        "trending_urls", click_history=boundary_clicks + tied_clicks + other_clicks
    ) == [
        (1, "/new", 5, 0, 1.5),
        (2, "/edge", 2, 2, 1.0),
        (3, "/Z", 1, 1, 1.0),
        (4, "/z", 1, 1, 1.0),
        (5, "/é", 1, 1, 1.0),
    ]


def test_path_prefixes_exclude_query_string_and_empty_segments(report):
    urls = ["/a/b", "/a/b", "a//b/?x=/c", "/a#/d", "/A ", "", None]
    assert report(
        "path_prefix_rollup", click_history=[make_history_row(0, url) for url in urls]
    ) == [
        ("/", 0, 6, 5, 1),
        ("/A ", 1, 1, 1, 1),
        ("/a", 1, 4, 3, 1),
        ("/a/b", 2, 3, 2, 3),
    ]


def test_url_variants_are_grouped_by_canonical_url_and_utc_day(report):
    clicks = [
        make_history_row(0, url)
        for url in ("/a", "/a", " //A/ ?q", "/É", "/é", "", None)
    ] + [make_history_row(-TICK, "a#x")]
    assert report("canonical_url_counts", click_history=clicks) == [
        (date_at(-1), "/a", 1, 1),
        (date_at(0), "/", 1, 1),
        (date_at(0), "/a", 3, 2),
        (date_at(0), "/É", 1, 1),
        (date_at(0), "/é", 1, 1),
    ]


def test_latest_redirect_rule_applies_and_cycles_resolve_to_null(report):
    updates = [
        ("/a", "/old", 5),
        ("/a", "/b", 5),
        ("/a", "/older", 4),
        ("/b", "/c", 0),
        ("/c", "/d", 0),
        ("/c", None, 1),
    ]
    updates += [("/x", "/y", 0), ("/y", "/y", 0)]
    rules = [
        (rule_id, source, target, timestamp_at(time))
        for rule_id, (source, target, time) in enumerate(updates)
    ]
    clicks = [make_history_row(0, url) for url in ("/a", "/a", "/c", "/x", None)]
    assert report(
        "redirect_resolved_counts", click_history=clicks, url_redirects=rules
    ) == [
        ("/a", 2, "/c", 2, 3),
        ("/c", 1, "/c", 0, 3),
        ("/x", 1, None, None, None),
    ]


def test_lookup_coverage_reports_first_matching_status(report):
    lookup_rows = [
        (url,) for url in ("/once", "/twice", "/twice", "/idle", "/idle", "", None)
    ]
    clicks = [
        make_history_row(time, url)
        for time, url in enumerate(["/once", "/twice", "/twice", "", None])
    ]
    assert report("lookup_coverage", click_history=clicks, url_lookup=lookup_rows) == [
        ("", 0, 1, 3, "unlisted"),
        ("/idle", 2, 0, None, "unused"),
        ("/once", 1, 1, 0, "covered"),
        ("/twice", 2, 2, 2, "overcounted"),
    ]


def test_lookup_version_is_valid_until_superseded_even_by_empty_version(report):
    versioned_lines = [
        (10, "/a"),
        (10, '"/a"'),
        (10, "/b"),
        (20, "/a"),
        (20, "/b,x"),
        (30, None),
    ]
    lines = [
        (line_id, timestamp_at(time), text)
        for line_id, (time, text) in enumerate(versioned_lines)
    ]
    clicks = [
        make_history_row(time, url)
        for time in (10 - TICK, 10, 20 - TICK, 20, 30)
        for url in ("/a", "/b")
    ]
    assert report(
        "listed_counts_as_of", click_history=clicks, lookup_file_lines=lines
    ) == [
        (date_at(0), 10, "/a", 4),
        (date_at(0), 10, "/b", 2),
        (date_at(0), 20, "/a", 1),
    ]


def test_hourly_series_spans_full_time_range_with_24_hour_rolling_sum(report):
    clicks = [
        make_history_row(-TICK, None),
        make_history_row(0),
        make_history_row(HOUR - TICK),
        make_history_row(24 * HOUR, "/other"),
    ]
    assert report(
        "listed_url_hourly_series",
        click_history=clicks,
        url_lookup=[("/a",), ("/a",), ("",)],
    ) == [
        ("/a", -HOUR, 0, 0),
        ("/a", 0, 2, 2),
        *(("/a", hour * HOUR, 0, 2) for hour in range(1, 24)),
        ("/a", 24 * HOUR, 0, 0),
    ]


def test_payload_clock_audit_tolerates_skew_up_to_twenty_seconds(report):
    now = int(timestamp_at(0).timestamp())
    payload_times = [
        0,
        -1,
        None,
        10**11,
        10**11 - 1,
        now + 21,
        now + 20,
        now - 20,
        now - 21,
        True,
    ]
    payloads = [to_json_bytes({"url": "", "time": time}) for time in payload_times]
    rows = [
        record(offset, time=0.9, received=-TICK, record_value=payload)
        for offset, payload in enumerate(payloads)
    ]
    assert report("payload_clock_audit", click_records=[*rows, *rows, record(99)]) == [
        (-HOUR, "ahead", 2),
        (-HOUR, "behind", 2),
        (-HOUR, "in_step", 2),
        (-HOUR, "milliseconds", 1),
        (-HOUR, "unset", 3),
        (0, "in_step", 1),
    ]


def test_reconciliation_assigns_total_to_minute_twenty_seconds_before_its_timestamp(
    report,
):
    counts = [
        *[make_result_record(0, {"count": 3}, time=60 - TICK)] * 2,
        make_result_record(1, {":count": 3}),
        make_result_record(2, {"count": 1.0}),
    ]
    totals = [
        make_result_record(0, {"total": 5}, "total", time=80 - TICK),
        make_result_record(1, {":total": 7}, "total", time=80),
    ]
    ignored = [
        make_result_record(2, {"count": 9}, "total"),
        make_result_record(0, {"count": 9}, "heartbeat", time=999),
    ]
    assert report(
        "result_topics_reconcile", result_records=counts + totals + ignored
    ) == [(0, 6, 5, 7), (60, 0, 7, -7)]


def test_partition_skew_report_breaks_top_key_ties_by_lowest_key(report):
    keys_by_partition = {
        0: [b"b", b"b", b'"a"', b'"a"', None, None, None],
        1: [b"\xff"],
        2: [None],
    }
    rows = [
        record(offset, partition=partition, record_key=key, record_value=key)
        for partition, keys in keys_by_partition.items()
        for offset, key in enumerate(keys)
    ]
    assert report("partition_skew_report", click_records=[*rows, rows[0]]) == [
        (0, 7, 7 / 3, 8, 2, '"a"', 2),
        (1, 1, 1 / 3, 1, 1, "", 1),
        (2, 1, 1 / 3, 0, 0, None, 0),
    ]


def test_null_key_records_are_partitioned_round_robin(report):
    rows = [record(offset, record_key=None) for offset in range(6)] + [
        record(6, record_key=b"")
    ] * 2
    assert report("partition_count_tradeoff", click_records=rows)[:2] == [
        (4, 7, 0, 3, 7 / 3),
        (8, 7, 2, 2, 3.5),
    ]


def test_closed_and_open_windows_together_account_for_every_click(report):
    tables = {
        "click_records": [record(0, time=time) for time in (59, 60, 80)],
        "url_lookup": [("/a",), ("/a",)],
    }
    closed_windows = report("click_windows_job", **tables)
    open_windows = report("open_window_report", **tables)
    assert open_windows == [
        ("counts", "/a", 80, 85, 1),
        ("stdout", "/a", 60, 120, 4),
        *(
            ("total", None, start, start + 10, n)
            for start, n in [(55, 2), (60, 1), (75, 1), (80, 1)]
        ),
    ]
    totals_by_output = {
        name: sum(row[-1] for row in closed_windows + open_windows if row[0] == name)
        for name, *_ in closed_windows
    }
    assert totals_by_output == {"counts": 3, "total": 6, "stdout": 6}


def test_daily_web_log_ingest_counts_distinct_requests_and_non_null_visitors(report):
    requests = [make_request(1, -TICK), *[make_request(2, 0, status=400)] * 2]
    requests += [
        make_request(3, 1, status=399),
        make_request(4, 2, visitor=None, status=None),
    ]
    expected = [(date_at(-1), "north", 1, 1, 0), (date_at(0), "north", 3, 1, 1)]
    assert report("web_log_daily_ingest", web_requests=requests) == expected


def test_traffic_sources_group_by_referrer_host_and_break_landing_page_ties_by_lowest_url(
    report,
):
    url_referrers = [
        ("/b", "https://WWW.example.org/x"),
        ("/a", "http://example.org:80"),
        ("/z", None),
        ("/z", ""),
    ]
    url_referrers += [("/a", ""), ("/a", "app:feed"), ("/a", "/inside"), (None, "")]
    requests = [
        make_request(request_id, 0, *url_referrer)
        for request_id, url_referrer in enumerate(url_referrers)
    ]
    assert report("traffic_source_counts", web_requests=[*requests, requests[0]]) == [
        (date_at(0), "direct", 3, "/z", 2),
        (date_at(0), "example.org", 2, "/a", 1),
        (date_at(0), "unknown", 1, "/a", 1),
    ]


def test_link_is_broken_if_any_response_at_latest_timestamp_is_404_or_410(report):
    responses = [
        ("/mended", 1, 404),
        ("/mended", 2, 200),
        ("/tied", 1, 410),
        ("/tied", 1, 200),
        ("/busy", 1, 500),
    ]
    responses += [
        ("/gone", 1, 200),
        ("/gone", 2, 404),
        ("/gone", 3, 410),
        ("/gone", 4, None),
    ]
    requests = [
        make_request(request_id, time, url, "/", status=status)
        for request_id, (url, time, status) in enumerate(responses)
    ]
    external_request = make_request(99, 5, "/gone", "https://example.org", status=404)
    assert report(
        "broken_link_report", web_requests=[*requests, *requests, external_request]
    ) == [
        ("/", "/gone", 3, 2, 2, 3),
        ("/", "/tied", 2, 1, 1, 1),
    ]
