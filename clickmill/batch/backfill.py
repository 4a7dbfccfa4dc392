"""Backfill jobs that recompute tables from the stored history."""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil, gcd
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, unix_date

from clickmill.functions.periods import DAY, HOUR, MINUTE, period_start, utc_day
from clickmill.operators import sketches
from clickmill.operators.history import (
    HOURS_PER_DAY,
    filter_by_hours,
    filter_history_clicks,
)
from clickmill.operators.joins import MaterializedTable
from clickmill.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    Windows,
    listed_counts,
    sliding_totals,
    url_counts,
)
from clickmill.sinks.tables import ParquetTable
from clickmill.storage import checkpoint_frame

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
ROLLUP_SCHEMA = (
    "grain string, period_start timestamp, all_urls boolean, url string, clicks bigint"
)


class WindowTables(NamedTuple):
    counts: ParquetTable
    totals: ParquetTable
    listed_minutes: ParquetTable


def backfill_windows(
    history: DataFrame,
    lookup: MaterializedTable,
    folder: str,
    windows: Windows = DEFAULT_WINDOW_CONFIG,
    days: tuple[date, date] | None = None,
) -> WindowTables:
    """Recompute the window job's three outputs by event time, including late clicks and closing all windows.

    Windows are partitioned by start day. Each day with clicks in `history` is overwritten, limited to the
    inclusive range `days` if given. `history` must contain all clicks for those days.

    A sliding window can span midnight, so totals are summed from the pre-aggregated `steps` table. This lets
    days be backfilled individually and in any order. The day before an overwritten day is rewritten
    in full only if one of its cross-midnight totals has changed.
    """
    if DAY % windows.count or DAY % windows.listed or windows.total > DAY:
        raise ValueError(
            "a backfill by day needs windows that fill a day, and totals of at most one"
        )
    clicks = clicks_with_lookahead = filter_history_clicks(history)
    if days:
        start_hour, end_hour = (
            (day - date(1970, 1, 1)).days * HOURS_PER_DAY
            for day in (days[0], days[1] + timedelta(1))
        )
        clicks = filter_by_hours(clicks_with_lookahead, range(start_hour, end_hour))
        clicks_with_lookahead = filter_by_hours(
            clicks_with_lookahead,
            range(start_hour, end_hour + ceil(windows.total / HOUR)),
        )
    counts_table = _replace(
        _with_window_day(url_counts(clicks, windows.count)),
        f"{folder}/counts",
        "window_day",
    )
    listed_table = _replace(
        _with_window_day(listed_counts(clicks, lookup, windows)),
        f"{folder}/listed_minutes",
        "window_day",
    )
    return WindowTables(
        counts_table,
        _backfill_totals(
            clicks_with_lookahead, folder, windows, days[1] if days else date.max
        ),
        listed_table,
    )


def _backfill_totals(
    clicks: DataFrame, folder: str, windows: Windows, last_day: date
) -> ParquetTable:
    """Backfill the sliding totals. Clicks after `last_day` are only used to complete that day's last windows."""
    step_start = period_start(
        "event_time", gcd(windows.total, windows.total_slide, DAY)
    ).alias("window_start")
    new_steps = checkpoint_frame(
        _with_window_day(clicks.groupBy(step_start).agg(count("*").alias("clicks")))
    )
    epoch_day = unix_date("window_day")
    is_replaced = col("window_day") <= last_day
    steps_table = _replace(
        new_steps.filter(is_replaced), f"{folder}/steps", "window_day"
    )
    replaced_days = {
        day
        for (day,) in new_steps.filter(is_replaced)
        .select(epoch_day)
        .distinct()
        .collect()
    }
    preceding_days = {day - 1 for day in replaced_days} - replaced_days

    step_counts = (
        steps_table.read()
        .filter(
            epoch_day.isin(
                [day + offset for day in replaced_days for offset in (-1, 0, 1)]
            )
        )
        .union(new_steps)
    )
    step_counts = step_counts.groupBy(col("window_start").alias("event_time")).agg(
        F.max("clicks").alias("clicks")
    )
    totals = checkpoint_frame(
        _with_window_day(sliding_totals(step_counts, windows, col("clicks")))
    )
    table = ParquetTable(
        clicks.sparkSession, f"{folder}/totals", totals.schema, ("window_day",)
    )
    new_and_stored = totals.union(table.read()).filter(epoch_day.isin(preceding_days))
    differences = new_and_stored.groupBy(*totals.columns).count().filter("count = 1")
    changed_days = {
        day for (day,) in differences.select(epoch_day).distinct().collect()
    }
    table.replace_partitions(
        totals.filter(epoch_day.isin(replaced_days | changed_days))
    )
    return table


def build_rollups(history: DataFrame, path: str) -> ParquetTable:
    """Write minute, hour and day rollups of `clicks`, both per URL (including null) and across `all_urls`.

    The table is overwritten with the counts from `history`, which is scanned once. Each coarser grain is
    aggregated from the stored rows of the previous grain.
    """
    table = ParquetTable(history.sparkSession, path, ROLLUP_SCHEMA, ("grain",))
    finer_counts = history.select(
        col("event_time").alias("period_start"), "url", lit(1).alias("clicks")
    )
    for grain, seconds in GRAINS.items():
        rollup = (
            finer_counts.withColumn(
                "period_start", period_start("period_start", seconds)
            )
            .groupingSets(
                [["period_start", "url"], ["period_start"]], "period_start", "url"
            )
            .agg(
                (grouping("url") == 1).alias("all_urls"),
                F.sum("clicks").alias("clicks"),
            )
        )
        table.replace_partitions(rollup.withColumn("grain", lit(grain)), arrange=False)
        finer_counts = table.read().filter((col("grain") == grain) & ~col("all_urls"))
    return table


def build_click_sketches(history: DataFrame, path: str) -> ParquetTable:
    """Write a daily count-min sketch for estimating the click count of any URL."""
    return _replace(
        sketches.build_daily_count_min(filter_history_clicks(history)),
        path,
        "click_day",
    )


def build_visitor_sketches(requests: DataFrame, path: str) -> ParquetTable:
    """Write a visitor sketch per URL and day. The sketches can be merged across any set of days."""
    return _replace(
        sketches.build_daily_visitor_sketches(requests), path, "request_day"
    )


def _with_window_day(df: DataFrame) -> DataFrame:
    return df.withColumn("window_day", utc_day("window_start"))


def _replace(df: DataFrame, path: str, partition_col: str) -> ParquetTable:
    table = ParquetTable(df.sparkSession, path, df.schema, (partition_col,))
    table.replace_partitions(df)
    return table
