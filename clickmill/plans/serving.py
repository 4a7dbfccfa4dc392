"""Plans for the streaming jobs that incrementally maintain all-time aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.decode import decode_clicks
from clickmill.operators.sketches import find_heavy_hitters
from clickmill.plans.inputs import replay_click_records, read_click_stream
from clickmill.plans.sql_views import CLICKS_CTE
from clickmill.sources.tables import read_table, stream_table
from clickmill.storage import new_work_folder
from clickmill.streaming import serving
from clickmill.streaming.job import backlog_run

CLICK_GRAND_TOTAL_SQL = f"""WITH {CLICKS_CTE}
SELECT count(*) - count(reason) AS total, count(reason) AS rejected FROM inspected"""


def click_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of valid clicks and rejected records, or zeros for empty input."""
    with backlog_run(spark, new_work_folder(spark, "grand_total")) as job:
        table = serving.keep_grand_total(
            job, stream_table(spark, data_dir, "click_records")
        )
    return table.read()


URL_TOTALS_UPSERT_SQL = f"""WITH {CLICKS_CTE}
SELECT url, count(*) AS clicks, min(record_ts) AS first_click, max(record_ts) AS last_click
FROM clicks GROUP BY url"""


def url_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all-time click totals per URL, stopping and resuming the job halfway through the replay."""
    folder = new_work_folder(spark, "url_totals")
    for records_df in replay_click_records(spark, data_dir, 2):
        with backlog_run(spark, folder) as job:
            table = serving.keep_url_totals(job, decode_clicks(records_df))
    return table.read()


URL_DECAYED_POPULARITY_SQL = f"""WITH {CLICKS_CTE}
SELECT url, scored_at, sum(pow(0.5, (epoch_us(scored_at) - epoch_us(record_ts)) / 600e6)) AS score
FROM (SELECT url, record_ts, max(record_ts) OVER (PARTITION BY url) AS scored_at FROM clicks) GROUP BY ALL"""


def url_decayed_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each URL's popularity as of its latest click, using exponential decay with a ten-minute half-life."""
    with backlog_run(spark, new_work_folder(spark, "popularity")) as job:
        table = serving.keep_popularity(job, read_click_stream(spark, data_dir))
    return table.read()


NEW_URL_ALERTS_SQL = f"""WITH {CLICKS_CTE}
SELECT url, min(received_at) AS first_received FROM clicks ANTI JOIN click_history USING (url) GROUP BY url"""


def new_url_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that appear in the stream but not in the click history."""
    history_df = read_table(spark, data_dir, "click_history")
    with backlog_run(spark, new_work_folder(spark, "new_urls")) as job:
        table = serving.materialize_new_urls(
            job, read_click_stream(spark, data_dir), history_df
        )
    return table.read()


def heavy_hitter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs that account for at least 0.5% of the click stream, using a fixed-size sketch."""
    with backlog_run(spark, new_work_folder(spark, "frequent_urls")) as job:
        sketch_table = serving.keep_frequent_urls(
            job, read_click_stream(spark, data_dir)
        )
    return find_heavy_hitters(sketch_table.read(), share=0.005)
