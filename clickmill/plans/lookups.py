"""Plans that load the URL lookup table and join it to clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.batch.listing import ListingPeriods, get_snapshot_times
from clickmill.batch.loads import load_lookup_lines
from clickmill.functions.periods import timestamp_literal
from clickmill.operators.lines import parse_lookup_lines
from clickmill.plans.inputs import export_lookup_csv, read_click_stream
from clickmill.plans.sql_views import (
    CLICKS_CTE,
    HISTORY_CTE,
    LISTED_CTE,
    LOOKUP_LINES_CTE,
)
from clickmill.reports import listed
from clickmill.sources.lookup import load_lookup
from clickmill.sources.tables import read_table
from clickmill.storage import new_work_folder
from clickmill.streaming.ingest import pass_listed_clicks
from clickmill.streaming.job import backlog_run

LOOKUP_CSV_LOAD_SQL = (
    f"WITH {LOOKUP_LINES_CTE} SELECT line_id, published_at, status, url FROM list_lines"
)


def lookup_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup file lines into the `lookup_entries` view and return each line's parse status."""
    lines_df = read_table(spark, data_dir, "lookup_file_lines")
    load_lookup_lines(lines_df, new_work_folder(spark, "lookup_load"))
    return parse_lookup_lines(lines_df).drop("line_text")


LOOKUP_VALIDITY_MERGE_SQL = f"""WITH {LOOKUP_LINES_CTE},
listings AS (
    SELECT *, edition_no - row_number() OVER (PARTITION BY url ORDER BY edition_no) AS run
    FROM (SELECT DISTINCT url, published_at FROM list_lines WHERE url IS NOT NULL)
    JOIN editions USING (published_at))
SELECT url, min(published_at) AS valid_from, last(replaced_at ORDER BY edition_no) AS valid_to
FROM listings GROUP BY url, run"""


def lookup_validity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each URL's validity periods from the older lookup snapshots, then merge in the latest snapshot."""
    lines_df = read_table(spark, data_dir, "lookup_file_lines")
    latest_snapshot_ts = timestamp_literal(
        max(get_snapshot_times(lines_df), default=None)
    )
    periods = ListingPeriods(spark, new_work_folder(spark, "listing_periods"))
    periods.merge(lines_df.filter(col("published_at") < latest_snapshot_ts))
    periods.merge(lines_df.filter(col("published_at") == latest_snapshot_ts))
    return periods.read()


LISTED_CLICK_JOIN_SQL = f"""WITH {CLICKS_CTE}
SELECT partition_no, record_offset, url, record_ts AS event_time
FROM clicks JOIN url_lookup USING (url) WHERE url <> ''"""


def listed_click_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the click stream to the URL lookup, returning one row per click and matching lookup entry."""
    with backlog_run(spark, new_work_folder(spark, "listed_clicks")) as job:
        lookup = load_lookup(spark, export_lookup_csv(spark, data_dir, job.folder))
        table = pass_listed_clicks(job, read_click_stream(spark, data_dir), lookup)
    return table.read()


LISTED_URL_HOURLY_SERIES_SQL = f"""WITH {HISTORY_CTE}, {LISTED_CTE},
hours AS (SELECT generate_series(date_trunc('hour', min(event_time)), max(event_time), INTERVAL 1 HOUR) FROM history),
grid AS (SELECT url, unnest((FROM hours)) AS hour_start FROM listed),
counted AS (SELECT url, date_trunc('hour', event_time) AS hour_start, count(*) AS n FROM history GROUP BY ALL)
SELECT url, hour_start, coalesce(n, 0) AS clicks,
       coalesce(sum(n) OVER (PARTITION BY url ORDER BY hour_start ROWS 23 PRECEDING), 0)::BIGINT AS clicks_24h
FROM grid LEFT JOIN counted USING (url, hour_start)"""


def listed_url_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly click series for each listed URL, with a rolling 24-hour sum."""
    return listed.build_hourly_series(
        read_table(spark, data_dir, "click_history"),
        read_table(spark, data_dir, "url_lookup"),
    )


LOOKUP_COVERAGE_SQL = f"""WITH {HISTORY_CTE},
entered AS (SELECT url, count(*) AS times FROM url_lookup WHERE url <> '' GROUP BY url),
clicked AS (SELECT url, count(*) AS n, max(event_time) AS last_click FROM past_clicks GROUP BY url)
SELECT url, coalesce(times, 0) AS entries, coalesce(n, 0) AS clicks, last_click,
       CASE WHEN times IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'unused'
            WHEN times > 1 THEN 'overcounted' ELSE 'covered' END AS status
FROM entered FULL JOIN clicked USING (url)"""


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL as covered, unused (never clicked), overcounted (duplicate entries) or unlisted."""
    return listed.classify_url_coverage(
        read_table(spark, data_dir, "click_history"),
        read_table(spark, data_dir, "url_lookup"),
    )


LISTED_COUNTS_AS_OF_SQL = f"""WITH {HISTORY_CTE}, {LOOKUP_LINES_CTE}
SELECT event_time::DATE AS click_day, published_at, url, count(*) AS url_count
FROM past_clicks ASOF JOIN editions ON event_time >= published_at JOIN list_lines USING (published_at, url)
GROUP BY ALL"""


def listed_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks per listed URL and lookup snapshot, using an as-of join on event time."""
    history_df = read_table(spark, data_dir, "click_history")
    return listed.count_clicks_by_edition(
        history_df, read_table(spark, data_dir, "lookup_file_lines")
    )
