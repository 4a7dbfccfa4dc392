"""Plans for daily web log ingestion and web log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.batch.loads import load_web_requests
from clickmill.plans.sql_views import REQUESTS_CTE
from clickmill.reports.requests import (
    find_broken_links,
    summarize_site_traffic,
    summarize_traffic_sources,
)
from clickmill.sources.tables import read_table
from clickmill.storage import new_work_folder

WEB_LOG_DAILY_INGEST_SQL = f"""WITH {REQUESTS_CTE}
SELECT requested_at::DATE AS request_day, site, count(*) AS requests, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (status_code >= 400) AS failed
FROM requests GROUP BY ALL"""


def web_log_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web logs into a date-partitioned table and return request, visitor and failure counts per day and site."""
    table = load_web_requests(
        read_table(spark, data_dir, "web_requests"), new_work_folder(spark, "web_logs")
    )
    return summarize_site_traffic(table.read())


TRAFFIC_SOURCE_COUNTS_SQL = rf"""WITH {REQUESTS_CTE},
landings AS (
    SELECT requested_at::DATE AS request_day, url, count(*) AS n,
           CASE WHEN coalesce(referrer, '') = '' THEN 'direct'
                ELSE coalesce(nullif(regexp_extract(lower(referrer), '^https?://([^/?#]*@)?(www\.)?([^/?#:]*)', 3), ''),
                              'unknown') END AS source
    FROM requests WHERE url IS NOT NULL AND NOT starts_with(coalesce(referrer, ''), '/') GROUP BY ALL)
SELECT request_day, source, sum(n)::BIGINT AS requests, first(url ORDER BY n DESC, url) AS landing_url,
       max(n) AS landing_requests
FROM landings GROUP BY ALL"""


def traffic_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests per traffic source (external referrer host or direct), with its top landing page."""
    return summarize_traffic_sources(read_table(spark, data_dir, "web_requests"))


BROKEN_LINK_REPORT_SQL = f"""WITH {REQUESTS_CTE}
SELECT referrer AS from_url, url AS to_url, count(*) AS moves, count(*) FILTER (missed) AS misses,
       min(requested_at) FILTER (missed) AS first_miss, max(requested_at) FILTER (missed) AS last_miss
FROM (SELECT *, status_code IN (404, 410) AS missed FROM requests)
WHERE url IS NOT NULL AND starts_with(referrer, '/') AND status_code IS NOT NULL
GROUP BY ALL HAVING last_miss = max(requested_at)"""


def broken_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal links whose most recent request returned HTTP 404 or 410."""
    return find_broken_links(read_table(spark, data_dir, "web_requests"))
