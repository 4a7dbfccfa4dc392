"""Reports that compare the URL lookup table with the click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from clickmill.functions.periods import DAY, period_index
from clickmill.operators.editions import count_edition_entries, get_edition_intervals
from clickmill.operators.history import (
    HOURS_PER_DAY,
    get_hour_range,
    filter_history_clicks,
    count_hourly_clicks,
    build_dense_series,
)
from clickmill.operators.joins import materialize_table
from clickmill.operators.lists import get_listed_urls


def build_hourly_series(history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each listed URL's `clicks` for every hour of the history, with the rolling sum `clicks_24h`."""
    listed_urls = materialize_table(get_listed_urls(lookup))
    hourly_counts = count_hourly_clicks(
        history.join(listed_urls.joinable, "url", "left_semi")
    )
    trailing_24h = (
        Window.partitionBy("url").orderBy("hour_no").rowsBetween(1 - HOURS_PER_DAY, 0)
    )
    return build_dense_series(
        listed_urls.frame, hourly_counts, get_hour_range(history)
    ).select(
        "url",
        "hour_start",
        "clicks",
        F.sum("clicks").over(trailing_24h).alias("clicks_24h"),
    )


def classify_url_coverage(history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Classify each clicked or listed URL as 'unlisted', 'unused', 'overcounted' or 'covered'."""
    clicks = filter_history_clicks(history).select("url", "event_time")
    entries = lookup.filter(col("url") != "").select("url")
    url_stats = (
        clicks.unionByName(entries, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            count_if(col("event_time").isNull()).alias("entries"),
            count("event_time").alias("clicks"),
            F.max("event_time").alias("last_click"),
        )
    )
    status = (
        when(col("entries") == 0, "unlisted")
        .when(col("clicks") == 0, "unused")
        .when(col("entries") > 1, "overcounted")
        .otherwise("covered")
    )
    return url_stats.withColumn("status", status)


def count_clicks_by_edition(history: DataFrame, edition_lines: DataFrame) -> DataFrame:
    """Compute the daily `url_count` of listed URLs by the lookup edition in effect at click time.

    A click counts once per matching entry. Edition validity intervals are exploded by day, so the
    point-in-time join compares a click only with the editions in effect on that day.
    """
    hours = get_hour_range(history)
    first_day, last_day = (
        lit(hour // HOURS_PER_DAY) for hour in (hours.start, hours.stop - 1)
    )
    start_day = greatest(period_index("published_at", DAY), first_day)
    end_day = least(period_index("replaced_at", DAY), last_day)
    edition_days = (
        get_edition_intervals(edition_lines)
        .filter(start_day <= end_day)
        .withColumn("day_no", explode(sequence(start_day, end_day)))
    )
    entry_counts = materialize_table(count_edition_entries(edition_lines))
    is_effective = expr(
        "event_time >= published_at AND (replaced_at IS NULL OR event_time < replaced_at)"
    )
    daily_counts = (
        history.join(entry_counts.joinable, "url", "left_semi")
        .withColumn("day_no", period_index("event_time", DAY))
        .join(materialize_table(edition_days).joinable, "day_no")
        .filter(is_effective)
        .groupBy(
            date_from_unix_date(col("day_no").cast("int")).alias("click_day"),
            "published_at",
            "url",
        )
        .count()
    )
    return daily_counts.join(entry_counts.joinable, ["published_at", "url"]).select(
        "click_day",
        "published_at",
        "url",
        (col("count") * col("entries")).alias("url_count"),
    )
