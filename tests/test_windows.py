"""Tests for window aggregations on batch DataFrames, where there is no late data and every window is emitted."""

import pytest

from clickmill.operators.lists import materialize_lookup
from clickmill.operators.windows import (
    Windows,
    listed_counts,
    minute_peaks,
    sliding_totals,
    url_counts,
)
from tests.support import timestamp_at, frame, make_history_row, collect_sorted_rows


def make_click_history_df(spark, *times_and_urls):
    return frame(
        spark, "click_history", [make_history_row(*click) for click in times_and_urls]
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    clicks_df = make_click_history_df(
        spark, (0, "/a"), (4.999999, "/a"), (5, "/a"), (5, "/A"), (-0.000001, "")
    )
    assert collect_sorted_rows(url_counts(clicks_df, 5)) == [
        (-5, 0, "", 1),
        (0, 5, "/a", 2),
        (5, 10, "/A", 1),
        (5, 10, "/a", 1),
    ]


def test_sliding_totals_count_each_click_in_two_windows_and_omit_empty_windows(spark):
    totals_df = sliding_totals(
        make_click_history_df(spark, (1, "/a"), (6, "/b"), (30, "/a"))
    )
    assert collect_sorted_rows(totals_df) == [
        (-5, 5, 1),
        (0, 10, 2),
        (5, 15, 1),
        (25, 35, 1),
        (30, 40, 1),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicate_lookup_url_doubles_count(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    lookup = materialize_lookup(
        frame(
            spark, "url_lookup", [("/a",), ("/a",), ("/b",), ("/unclicked",), (None,)]
        )
    )
    clicks_df = make_click_history_df(
        spark, (0, "/a"), (59, "/a"), (60, "/b"), (0, "/unlisted"), (0, None)
    ).repartition(3)
    assert lookup.is_small == broadcast
    assert collect_sorted_rows(listed_counts(clicks_df, lookup)) == [
        ("/a", 0, 60, 59.999, 4),
        ("/b", 60, 120, 119.999, 1),
    ]


def test_minute_peak_is_earliest_window_with_max_count(spark):
    clicks_df = make_click_history_df(
        spark, *((time, "/a") for time in (60, 70, 74, 115, 119))
    )
    assert collect_sorted_rows(minute_peaks(clicks_df)) == [(60, "/a", 5, 3, 2, 70)]


def test_minute_peaks_rejects_window_duration_that_does_not_divide_a_minute(spark):
    with pytest.raises(ValueError, match="7 seconds"):
        minute_peaks(make_click_history_df(spark), Windows(count=7))


def test_windows_of_any_duration_are_epoch_aligned(spark):
    start = -(timestamp_at(0).timestamp() % 17)
    assert collect_sorted_rows(
        url_counts(make_click_history_df(spark, (0, "/a")), 17)
    ) == [(start, start + 17, "/a", 1)]
