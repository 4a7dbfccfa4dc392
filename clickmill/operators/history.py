"""Shared transformations for the stored click history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, timestamp_seconds

from clickmill.functions.periods import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    period_index,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def filter_history_clicks(history: DataFrame) -> DataFrame:
    """Return the history rows with a non-null URL."""
    return history.filter(col("url").isNotNull())


def count_clicks_per_url(history: DataFrame) -> DataFrame:
    """Count `clicks` per URL. Use this as the input for computations that depend only on the URL."""
    return filter_history_clicks(history).groupBy("url").agg(count("*").alias("clicks"))


def get_hour_range(df: DataFrame, timestamp_col: str = "event_time") -> range:
    """Return the range of epoch hours from the earliest row to the latest, inclusive."""
    first, last = df.agg(
        period_index(F.min(timestamp_col), HOUR),
        period_index(F.max(timestamp_col), HOUR),
    ).first()
    return range(0) if first is None else range(first, last + 1)


def last_day_start(hours: range) -> int:
    """Return the first hour of the UTC day in which `hours` ends. That day is usually incomplete."""
    return (hours.stop - 1) // HOURS_PER_DAY * HOURS_PER_DAY


def filter_by_hours(history: DataFrame, hours: range) -> DataFrame:
    """Filter rows to `hours` using a predicate that can be pushed down to the scan."""
    start, stop = (
        timestamp_literal(hour * HOUR * MICROS_PER_SECOND)
        for hour in (hours.start, hours.stop)
    )
    return history.filter((col("event_time") >= start) & (col("event_time") < stop))


def count_hourly_clicks(history: DataFrame) -> DataFrame:
    """Count `clicks` per URL and epoch hour (`hour_no`). Hours without clicks are omitted."""
    hour_no = period_index("event_time", HOUR).alias("hour_no")
    return (
        filter_history_clicks(history)
        .groupBy("url", hour_no)
        .agg(count("*").alias("clicks"))
    )


def explode_hours(urls: DataFrame, hours: range) -> DataFrame:
    """Expand each row of `urls` into one row per `hour_no` in `hours`."""
    hour_sequence = sequence(lit(hours.start).cast("bigint"), lit(hours.stop - 1))
    # Repartition first: the input may fit in a single task, but the explode greatly increases its size.
    repartitioned = urls.repartition(
        urls.sparkSession.sparkContext.defaultParallelism, "url"
    )
    return repartitioned.withColumn("hour_no", explode(hour_sequence)).filter(
        lit(bool(hours))
    )


def build_dense_series(
    urls: DataFrame, hourly_counts: DataFrame, hours: range
) -> DataFrame:
    """Return one row per URL and hour, with `hour_start` and `clicks` from `hourly_counts`, filling gaps with 0."""
    series = (
        explode_hours(urls, hours)
        .join(hourly_counts, ["url", "hour_no"], "left")
        .fillna({"clicks": 0})
    )
    return series.withColumn("hour_start", timestamp_seconds(col("hour_no") * HOUR))
