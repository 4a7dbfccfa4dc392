"""Tests that compare sketches, quantiles and samples with exact results on synthetic data."""

import math
import random
from collections import Counter, defaultdict

import pytest

from clickmill.operators import sketches
from clickmill.operators.decode import decode_clicks
from clickmill.plans import audits, daily, reports, serving
from clickmill.reports.traffic import sample_per_url
from tests.support import (
    date_at,
    frame,
    make_history_row,
    record,
    make_request,
    collect_sorted_rows,
    write_tables,
)

SECONDS_PER_DAY = 86_400
SUMMARY_SCHEMA = "url string, estimate bigint, seen bigint"


def generate_skewed_urls(count, seed=5):
    """Generate URLs with one hot key (about a third of the total), a few edge-case values and a long tail."""
    rng = random.Random(seed)
    tail_urls = (f"/page/{int(20_000 ** rng.random())}" for _ in range(count))
    return [
        rng.choices(["/hot", "", "null", "/Ü", url], [33, 1, 1, 1, 64])[0]
        for url in tail_urls
    ]


def assert_close_counts(pairs):
    """Assert that at least 99% of estimates are within 5% or 2 of the exact count, and all within 15% or 4."""
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(estimate >= 1 for estimate, _ in pairs)
    assert all(error <= max(0.15 * exact, 4) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99 * len(
        errors
    )


def test_finds_heavy_hitters_when_url_cardinality_exceeds_counters(spark, folder):
    urls = generate_skewed_urls(30_000)
    records = [record(offset // 2, url) for offset, url in enumerate(urls)] + [
        record(-1, record_value=None)
    ]
    exact_counts, total = Counter(urls), len(urls)
    assert len(exact_counts) > sketches.FREQUENT_URL_COUNTERS
    actual = collect_sorted_rows(
        serving.heavy_hitter_urls(spark, write_tables(folder, click_records=records))
    )
    assert {url for url, n in exact_counts.items() if n >= 0.005 * total} <= {
        url for url, *_ in actual
    }
    for url, estimate, total_seen in actual:
        assert total_seen == total
        assert exact_counts[url] >= 0.004 * total
        assert 0 <= exact_counts[url] - estimate <= 0.001 * total


def test_frequent_url_summary_keeps_size_and_error_bounds_across_merges(spark):
    urls, summary = generate_skewed_urls(2000), []
    for start in range(0, len(urls), 400):
        rows = summary + [(url, 1, 1) for url in urls[start : start + 400]]
        summary = collect_sorted_rows(
            sketches.merge_frequent_urls(frame(spark, SUMMARY_SCHEMA, rows), counters=9)
        )
        assert len(summary) <= 10
    estimates = {url: estimate for url, estimate, _ in summary}
    assert summary[0] == (None, 0, len(urls))
    assert all(
        0 <= n - estimates.get(url, 0) <= len(urls) / 10
        for url, n in Counter(urls).items()
    )


def test_daily_sketches_never_undercount_and_rarely_overcount(spark, folder):
    clicks = [
        ((0, 1, 3)[i % 3], url) for i, url in enumerate(generate_skewed_urls(30_000))
    ]
    lookup_urls = ["/hot", "/never", *(f"/page/{page_id}" for page_id in range(200))]
    write_tables(
        folder,
        click_history=[
            make_history_row(day_offset * SECONDS_PER_DAY, url)
            for day_offset, url in [*clicks, (2, None)]
        ],
        url_lookup=[(url,) for url in [*lookup_urls, "/hot", "", None]],
    )
    exact_counts = Counter((date_at(day_offset), url) for day_offset, url in clicks)
    actual = collect_sorted_rows(daily.listed_counts_from_summary(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (date_at(day_offset), url) for day_offset in (0, 1, 3) for url in lookup_urls
    )
    assert all(
        exact_counts[date, url] <= estimate <= total == 10_000
        for date, url, estimate, total in actual
    )
    assert sum(
        estimate - exact_counts[date, url] <= 10 for date, url, estimate, _ in actual
    ) >= 0.99 * len(actual)


def test_returning_visitor_is_counted_once_in_trailing_week(spark, folder):
    rng = random.Random(2)
    visits = [
        (
            rng.choice([0, 1, 6, 7, 15]),
            rng.choices(["/hot", "", None], [95, 4, 1])[0],
            rng.randrange(9000),
        )
        for _ in range(20_000)
    ]
    visits += [(0, "/anonymous", None), (3, "/once", 0)]
    requests = [
        make_request(request_id, day_offset * SECONDS_PER_DAY, url, visitor=visitor_id)
        for request_id, (day_offset, url, visitor_id) in enumerate(visits)
    ]
    visitors_by_url_date = defaultdict(list)
    for day_offset, url, visitor_id in visits:
        if url is not None and visitor_id is not None:
            visitors_by_url_date[url, date_at(day_offset)].append(visitor_id)
    actual = collect_sorted_rows(
        daily.weekly_visitors_approx(
            spark, write_tables(folder, web_requests=requests + requests[:900])
        )
    )
    assert [row[:3] for row in actual] == sorted(
        (*key, len(visitors)) for key, visitors in visitors_by_url_date.items()
    )

    def get_weekly_visitors(url, end_date):
        window_keys = [
            key
            for key in visitors_by_url_date
            if key[0] == url and 0 <= (end_date - key[1]).days <= 6
        ]
        return {
            visitor_id
            for key in window_keys
            for visitor_id in visitors_by_url_date[key]
        }

    assert_close_counts(
        [
            (estimate, len(set(visitors_by_url_date[url, date])))
            for url, date, _, estimate, _ in actual
        ]
    )
    assert_close_counts(
        [
            (estimate, len(get_weekly_visitors(url, date)))
            for url, date, *_, estimate in actual
        ]
    )


def test_delay_quantiles_are_within_rank_error_tolerance(spark, folder):
    rng = random.Random(4)
    delays = {
        0: [int(rng.lognormvariate(5, 2)) - 50 for _ in range(30_000)],
        1: [-7],
        2: [3, 3, 900],
    }
    records = [
        record(
            0,
            time=1000 - (delay + 0.5) / 1000,
            received=1000,
            partition=partition,
            record_value=None,
        )
        for partition in delays
        for delay in delays[partition]
    ]
    actual = collect_sorted_rows(
        audits.delivery_delay_quantiles(
            spark, write_tables(folder, click_records=records)
        )
    )
    assert len(actual) == len(delays)
    for partition, hour, count, *estimates, max_delay in actual:
        sorted_delays = sorted(delays[partition])
        assert (hour, count, max_delay) == (0, len(sorted_delays), sorted_delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count) + 1
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[min(max_rank, count) - 1]
            )


def test_sample_is_unbiased_regardless_of_row_order_and_duplicates(spark, folder):
    urls = [f"/busy/{i % 60}" for i in range(6000)] + ["", "/few", "/few"]
    records = [
        record(offset, url, offset, partition=offset % 3)
        for offset, url in enumerate(urls)
    ]
    records_with_duplicates = (
        records[:3000] * 3 + records + [record(-1, record_value=b"[]")]
    )
    actual = collect_sorted_rows(
        reports.click_sample_per_url(
            spark, write_tables(folder, click_records=records_with_duplicates)
        )
    )
    click_counts = Counter(urls)
    expected = [
        (url, rank + 1, n / min(n, 20))
        for url, n in sorted(click_counts.items())
        for rank in range(min(n, 20))
    ]
    assert [(url, rank, weight) for url, rank, *_, weight in actual] == expected
    assert all(
        urls[offset] == url and partition == offset % 3
        for url, _, partition, offset, _ in actual
    )
    sampled_offsets = {offset for *_, offset, _ in actual}
    assert len(sampled_offsets) == len(actual)
    assert sum(offset < 3000 for offset in sampled_offsets) / len(
        sampled_offsets
    ) == pytest.approx(0.5, abs=0.05)
    assert (
        collect_sorted_rows(
            sample_per_url(decode_clicks(frame(spark, "click_records", records[::-1])))
        )
        == actual
    )
