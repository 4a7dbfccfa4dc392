"""Forecast hourly clicks as a URL's recent level multiplied by its daily and weekly seasonal factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
)

from clickmill.operators.history import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    build_dense_series,
)

WEEKLY_RATES_SCHEMA = "url string, hour_of_week int, rate double"

_LEVEL_HALF_LIFE_HOURS = 3 * HOURS_PER_DAY

# Pseudocounts added to every hour and weekday, which shrink the seasonal factors of low-traffic URLs towards 1.
_HOUR_PRIOR = 1
_WEEKDAY_PRIOR = 50


def fit_weekly_rates(
    urls: DataFrame, hourly_clicks: DataFrame, hours: range
) -> DataFrame:
    """Estimate the expected clicks per URL and hour of week, training on exactly the range `hours`.

    `hourly_clicks` is the output of `count_hourly_clicks`. Counts far above the median for their hour of
    day are capped first, so that a one-off spike does not distort the seasonality.
    """
    hour_no = col("hour_no")
    series = build_dense_series(urls, hourly_clicks, hours).withColumns(
        {"hour": pmod(hour_no, lit(HOURS_PER_DAY)), "weekday": _day_of_week(hour_no)}
    )
    median_clicks = F.median("clicks").over(Window.partitionBy("url", "hour"))
    capped = series.withColumn("clicks", least("clicks", 2 * median_clicks + 3))
    weight = F.pow(0.5, (hours.stop - hour_no) / _LEVEL_HALF_LIFE_HOURS)
    fitted = capped.groupBy("url").agg(
        (F.sum(weight * col("clicks")) / F.sum(weight)).alias("level"),
        _seasonal_factor("hour", HOURS_PER_DAY, _HOUR_PRIOR).alias("by_hour"),
        _seasonal_factor("weekday", 7, _WEEKDAY_PRIOR).alias("by_weekday"),
    )
    hour_of_week = col("hour_of_week")
    rate = (
        col("level")
        * col("by_hour")[hour_of_week % HOURS_PER_DAY]
        * col("by_weekday")[_day_of_week(hour_of_week)]
    )
    week_hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    return fitted.withColumn("hour_of_week", week_hours).select(
        "url", "hour_of_week", rate.alias("rate")
    )


def with_forecast(url_hours: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the `forecast` for each (`url`, `hour_no`), defaulting to 0 for URLs missing from the model.

    The forecast is the median of a Poisson distribution with the fitted rate, which minimizes absolute error.
    """
    keyed = url_hours.withColumn("hour_of_week", pmod("hour_no", lit(HOURS_PER_WEEK)))
    median = floor(col("rate") + 1 / 3 - try_divide(lit(0.02), "rate"))
    forecast = greatest(median, lit(0)).cast("double").alias("forecast")
    return keyed.join(rates, ["url", "hour_of_week"], "left").select(
        *url_hours.columns, forecast
    )


def backtest(
    urls: DataFrame,
    hourly_clicks: DataFrame,
    rates: DataFrame,
    train_hours: range,
    test_hours: range,
) -> DataFrame:
    """Return `actual`, `forecast` and `baseline` (the mean over the training hours) for each URL and test hour."""
    train_by_url = hourly_clicks.filter(col("hour_no") < train_hours.stop).groupBy(
        "url"
    )
    baselines = train_by_url.agg(
        (F.sum("clicks") / max(len(train_hours), 1)).alias("baseline")
    )
    series = build_dense_series(
        urls.join(baselines, "url", "left").fillna({"baseline": 0.0}),
        hourly_clicks,
        test_hours,
    )
    return with_forecast(series, rates).selectExpr(
        "url", "hour_start", "clicks AS actual", "baseline", "forecast"
    )


def _day_of_week(hour_no: Column) -> Column:
    return pmod(floor(hour_no / HOURS_PER_DAY), lit(7))


def _seasonal_factor(season_col: str, num_seasons: int, prior: int) -> Column:
    """Return an array with, per value of `season_col`, the smoothed ratio of actual to non-seasonal expected clicks."""
    factors = (
        f"(sum(if({season_col} = {index}, clicks, 0)) + {prior}) / (count_if({season_col} = {index}) * avg(clicks) + {prior})"
        for index in range(num_seasons)
    )
    return expr(f"array({', '.join(factors)})")
