"""Detect spikes and outages in the hourly clicks of high-traffic URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, median

from clickmill.functions.periods import hour_of_day
from clickmill.operators.history import (
    get_hour_range,
    count_hourly_clicks,
    build_dense_series,
)
from clickmill.storage import checkpoint_frame

BASELINE_SCHEMA = "url string, hour_of_day int, expected double"


@dataclass(frozen=True)
class AnomalyRule:
    """Thresholds for flagging an hour as anomalous.

    A spike is an hour with at least `factor` times the baseline plus `margin` clicks.
    An outage is an hour with no clicks and a baseline of at least `margin`.
    """

    factor: float = 10
    margin: float = 30


DEFAULT_ANOMALY_RULE = AnomalyRule()


def build_busy_url_series(history: DataFrame, min_clicks: int = 100) -> DataFrame:
    """Return a dense hourly `clicks` series over the full history for each URL with at least `min_clicks` in total."""
    hourly_clicks = count_hourly_clicks(history).withColumn(
        "all_clicks", F.sum("clicks").over(Window.partitionBy("url"))
    )
    busy_url_clicks = checkpoint_frame(
        hourly_clicks.filter(col("all_clicks") >= min_clicks).drop("all_clicks")
    )
    series = build_dense_series(
        busy_url_clicks.select("url").distinct(),
        busy_url_clicks,
        get_hour_range(history),
    )
    return series.select("url", "hour_start", "clicks")


def fit_baselines(series: DataFrame) -> DataFrame:
    """Compute median clicks per URL and hour of day. Unlike the mean, the median is robust to spikes and outages."""
    by_hour = series.groupBy("url", hour_of_day("hour_start").alias("hour_of_day"))
    return by_hour.agg(median("clicks").alias("expected"))


def flag_anomalies(
    series: DataFrame, baselines: DataFrame, rule: AnomalyRule = DEFAULT_ANOMALY_RULE
) -> DataFrame:
    """Add the `expected` baseline (0 if none was fitted) and an `anomalous` flag to each hour."""
    clicks = col("clicks")
    expected = coalesce("expected", lit(0.0))
    is_spike = clicks >= rule.factor * expected + rule.margin
    is_outage = (clicks == 0) & (expected >= rule.margin)
    joined = series.withColumn("hour_of_day", hour_of_day("hour_start")).join(
        baselines, ["url", "hour_of_day"], "left"
    )
    return joined.select(
        *series.columns,
        expected.alias("expected"),
        (is_spike | is_outage).alias("anomalous"),
    )
