"""Plans that fit a model, persist it, and run inference with the persisted copy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clickmill.functions.periods import HOUR, period_index
from clickmill.models import (
    anomalies,
    day_shapes,
    forecast,
    next_page,
    robots,
    templates,
)
from clickmill.operators.history import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    get_hour_range,
    count_hourly_clicks,
    last_day_start,
)
from clickmill.operators.joins import materialize_table
from clickmill.operators.lists import get_listed_urls
from clickmill.operators.moves import moves
from clickmill.plans.sql_views import REQUESTS_CTE
from clickmill.reports.requests import count_requests_by_visitor_type
from clickmill.sinks.versions import VersionedTable
from clickmill.sources.tables import read_table
from clickmill.storage import checkpoint_frame, new_work_folder

logger = logging.getLogger(__name__)


def url_day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs into five clusters by their hour-of-day click profile."""
    profiles_df = checkpoint_frame(
        day_shapes.build_hourly_profiles(read_table(spark, data_dir, "click_history"))
    )
    model_table = VersionedTable(
        spark, new_work_folder(spark, "day_shape_centres"), day_shapes.CENTRES
    )
    return day_shapes.assign_clusters(
        profiles_df, model_table.write(day_shapes.fit_centroids(profiles_df))
    )


def hourly_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each listed URL's hourly click forecast on the last full week, training on the preceding weeks."""
    history_df = read_table(spark, data_dir, "click_history")
    hours = get_hour_range(history_df)
    week_end = last_day_start(hours)
    test_hours = range(week_end - HOURS_PER_WEEK, week_end) if hours else hours
    train_hours = range(hours.start - hours.start % HOURS_PER_DAY, test_hours.start)
    listed_urls = materialize_table(
        get_listed_urls(read_table(spark, data_dir, "url_lookup"))
    )
    hourly_df = checkpoint_frame(
        count_hourly_clicks(history_df.join(listed_urls.joinable, "url", "left_semi"))
    )
    model_table = VersionedTable(
        spark, new_work_folder(spark, "weekly_rates"), forecast.WEEKLY_RATES_SCHEMA
    )
    rates_df = model_table.write(
        forecast.fit_weekly_rates(listed_urls.frame, hourly_df, train_hours)
    )
    return forecast.backtest(
        listed_urls.frame, hourly_df, rates_df, train_hours, test_hours
    )


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-traffic URL's hourly series with its baseline, flagging spikes and outages."""
    series_df = anomalies.build_busy_url_series(
        read_table(spark, data_dir, "click_history")
    )
    model_table = VersionedTable(
        spark, new_work_folder(spark, "normal_levels"), anomalies.BASELINE_SCHEMA
    )
    return anomalies.flag_anomalies(
        series_df, model_table.write(anomalies.fit_baselines(series_df))
    )


def robot_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's robot score. Also persist and log the ROC AUC on the held-out test set."""
    folder = new_work_folder(spark, "robot_model")
    scored_df = _score_visitors(spark, data_dir, folder)
    metrics_df = robots.compute_roc_auc(scored_df.filter(col("subset") == "test"))
    saved_metrics_df = VersionedTable(
        spark, f"{folder}/quality", robots.ROBOT_QUALITY_SCHEMA
    ).write(metrics_df)
    logger.info(
        "robot model in %s, on the test visitors: %s",
        folder,
        saved_metrics_df.first().asDict(),
    )
    return scored_df.select("visitor_id", "requests", "subset", "robot_score")


def daily_counts_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests per URL by visitor type: human, robot or unknown."""
    scored_df = _score_visitors(spark, data_dir, new_work_folder(spark, "robot_model"))
    return count_requests_by_visitor_type(
        read_table(spark, data_dir, "web_requests"),
        robots.filter_likely_robots(scored_df),
    )


NEXT_URL_MODEL_SQL = f"""WITH {REQUESTS_CTE},
split AS (SELECT *, requested_at::DATE >= (SELECT max(requested_at)::DATE - 1 FROM requests) AS is_test FROM moves),
links AS (
    SELECT from_url, to_url, count(*) FILTER (NOT is_test) AS trained, count(*) FILTER (is_test) AS tested
    FROM split GROUP BY ALL)
SELECT from_url, (row_number() OVER (PARTITION BY from_url ORDER BY trained DESC, to_url))::INT AS place, to_url,
       trained AS moves, trained / nullif(sum(trained) OVER (PARTITION BY from_url), 0) AS probability,
       tested AS test_hits, (sum(tested) OVER (PARTITION BY from_url))::BIGINT AS test_moves
FROM links QUALIFY place <= 3 AND trained > 0"""


def next_url_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three next pages for each page and evaluate on the last two days of transitions."""
    requests_df = read_table(spark, data_dir, "web_requests")
    test_start = (
        last_day_start(get_hour_range(requests_df, "requested_at")) - HOURS_PER_DAY
    )
    is_test = (period_index("requested_at", HOUR) >= test_start).alias("is_test")
    transitions_df = checkpoint_frame(
        moves(requests_df)
        .groupBy("from_url", "to_url", is_test)
        .agg(count("*").alias("moves"))
    )
    model_table = VersionedTable(
        spark, new_work_folder(spark, "next_pages"), next_page.NEXT_PAGES_SCHEMA
    )
    model_df = model_table.write(
        next_page.fit_next_pages(transitions_df.filter("NOT is_test"))
    )
    return next_page.with_test_results(model_df, transitions_df.filter("is_test"))


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the site's route templates from its URLs and count clicks per template."""
    return templates.mine_route_templates(read_table(spark, data_dir, "click_history"))


def _score_visitors(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    features_df = robots.build_visitor_features(
        read_table(spark, data_dir, "web_requests")
    )
    visitors_df = checkpoint_frame(
        robots.with_labels(features_df, read_table(spark, data_dir, "visitor_labels"))
    )
    weights_df = robots.fit_robot_weights(visitors_df.filter(col("subset") == "train"))
    return robots.with_robot_score(
        visitors_df,
        VersionedTable(spark, f"{folder}/weights", robots.ROBOT_WEIGHTS_SCHEMA).write(
            weights_df
        ),
    )
