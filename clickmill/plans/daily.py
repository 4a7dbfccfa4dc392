"""Plans for the jobs that maintain daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.batch.backfill import (
    build_click_sketches,
    build_rollups,
    build_visitor_sketches,
)
from clickmill.batch.daily import MergedDailyCounts, write_daily_counts
from clickmill.batch.retention import ClickStore
from clickmill.operators.lists import get_listed_urls
from clickmill.operators.sketches import query_count_min, estimate_weekly_visitors
from clickmill.plans.sql_views import CLICKS_CTE, HISTORY_CTE
from clickmill.sources.tables import read_table
from clickmill.storage import new_work_folder

DAILY_URL_COUNTS_SQL = f"""WITH {CLICKS_CTE}
SELECT record_ts::DATE AS click_day, url, count(DISTINCT (partition_no, record_offset)) AS clicks
FROM clicks GROUP BY ALL"""


def daily_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-day report of exact click counts per URL and day from the raw topic."""
    return write_daily_counts(
        read_table(spark, data_dir, "click_records"), new_work_folder(spark, "daily")
    ).read()


DAILY_COUNTS_MERGE_SQL = f"""WITH {CLICKS_CTE}, {HISTORY_CTE},
started AS (SELECT event_time::DATE AS click_day, url, count(*) AS had FROM past_clicks GROUP BY ALL),
arrived AS (
    SELECT record_ts::DATE AS click_day, url, count(DISTINCT (partition_no, record_offset)) AS gained
    FROM clicks GROUP BY ALL)
SELECT click_day, url, coalesce(had, 0) + coalesce(gained, 0) AS clicks, coalesce(gained, 0) AS added,
       CASE WHEN had IS NULL THEN 'inserted' WHEN gained IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM started FULL JOIN arrived USING (click_day, url)"""


def daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily counts from the click history, upsert the topic's counts, and return the table."""
    counts = MergedDailyCounts(spark, new_work_folder(spark, "daily_merge"))
    counts.start_from(read_table(spark, data_dir, "click_history"))
    counts.merge(read_table(spark, data_dir, "click_records"))
    return counts.table.read()


HISTORY_RETENTION_SQL = f"""WITH {HISTORY_CTE},
counted AS (SELECT event_time::DATE AS click_day, url, count(*) AS n FROM history GROUP BY ALL),
tiered AS (SELECT *, if(click_day >= max(click_day) OVER () - 27, 'raw', 'rolled') AS tier FROM counted)
SELECT click_day, tier, sum(if(tier = 'raw', n, 1))::BIGINT AS stored_rows, sum(n)::BIGINT AS clicks
FROM tiered GROUP BY ALL"""


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the click history into a store, roll up all but the last 28 days, and return its inventory."""
    store = ClickStore(spark, new_work_folder(spark, "click_store"))
    store.put_days(read_table(spark, data_dir, "click_history"))
    store.roll_up()
    return store.inventory()


COUNT_ROLLUP_LEVELS_SQL = f"""WITH {HISTORY_CTE},
periods AS (
    SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start, url
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM history))
SELECT grain, period_start, grouping(url) = 1 AS all_urls, url, count(*) AS clicks
FROM periods GROUP BY grain, period_start, ROLLUP (url)"""


def count_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard rollups by minute, hour and day, per URL and across all URLs."""
    return build_rollups(
        read_table(spark, data_dir, "click_history"), new_work_folder(spark, "rollups")
    ).read()


def listed_counts_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listed URL's daily clicks from count-min sketches built without the lookup table."""
    sketch = build_click_sketches(
        read_table(spark, data_dir, "click_history"),
        new_work_folder(spark, "click_sketches"),
    )
    return query_count_min(
        sketch.read(), get_listed_urls(read_table(spark, data_dir, "url_lookup"))
    )


def weekly_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each URL's distinct visitors per day and trailing week from stored daily sketches."""
    requests = read_table(spark, data_dir, "web_requests")
    return estimate_weekly_visitors(
        build_visitor_sketches(
            requests, new_work_folder(spark, "visitor_sketches")
        ).read()
    )
