"""Plans for the traffic and navigation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.inputs import read_clicks
from clickmill.plans.sql_views import HISTORY_CTE, REQUESTS_CTE
from clickmill.reports import navigation, traffic
from clickmill.sources.tables import read_table

TRENDING_URLS_SQL = f"""WITH {HISTORY_CTE},
weeks AS (
    SELECT url, count(*) FILTER (age BETWEEN 1 AND 7) AS recent, count(*) FILTER (age BETWEEN 8 AND 14) AS earlier,
           (recent + 10) / (earlier + 10) AS growth
    FROM (SELECT url, (SELECT max(event_time)::DATE FROM history) - event_time::DATE AS age FROM past_clicks)
    GROUP BY url)
SELECT (row_number() OVER (ORDER BY growth DESC, recent DESC, url))::INT AS place, *
FROM weeks WHERE recent > 0 QUALIFY place <= 100"""


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 URLs by week-over-week click growth."""
    return traffic.find_trending_urls(read_table(spark, data_dir, "click_history"))


PATH_PREFIX_ROLLUP_SQL = f"""WITH {HISTORY_CTE},
cut AS (SELECT url, regexp_extract_all(regexp_extract(url, '^[^?#]*'), '[^/]+') AS segments FROM past_clicks),
levels AS (SELECT *, unnest(range(len(segments) + 1))::INT AS depth FROM cut)
SELECT '/' || coalesce(array_to_string(segments[:depth], '/'), '') AS prefix, depth, count(*) AS clicks,
       count(DISTINCT url) AS urls, count(*) FILTER (depth = len(segments)) AS own_clicks
FROM levels GROUP BY prefix, depth"""


def path_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up click counts by URL path prefix at every depth."""
    return traffic.rollup_by_path_prefix(read_table(spark, data_dir, "click_history"))


CANONICAL_URL_COUNTS_SQL = f"""WITH {HISTORY_CTE},
lowered AS (
    SELECT *, translate(trim(regexp_extract(url, '^[^?#]*'), ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS path
    FROM past_clicks)
SELECT event_time::DATE AS click_day, '/' || trim(regexp_replace(path, '/+', '/', 'g'), '/') AS page,
       count(*) AS clicks, count(DISTINCT url) AS spellings
FROM lowered GROUP BY ALL"""


def canonical_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks per page after normalizing URLs to their canonical form."""
    return traffic.count_daily_page_clicks(read_table(spark, data_dir, "click_history"))


REDIRECT_RESOLVED_COUNTS_SQL = f"""WITH RECURSIVE {HISTORY_CTE},
rules AS (
    SELECT from_url, to_url FROM url_redirects
    QUALIFY row_number() OVER (PARTITION BY from_url ORDER BY changed_at DESC, rule_id DESC) = 1
        AND to_url IS NOT NULL),
clicked AS (SELECT url, count(*) AS clicks FROM past_clicks GROUP BY url),
walks AS (
    SELECT url, url AS final_url, [url] AS trail FROM clicked
    UNION ALL
    SELECT url, to_url, list_append(trail, to_url) FROM walks JOIN rules ON from_url = final_url
    WHERE NOT list_contains(trail, to_url)),
ended AS (SELECT url, final_url, (len(trail) - 1)::INT AS hops FROM walks ANTI JOIN rules ON from_url = final_url)
SELECT url, clicks, final_url, hops,
       CASE WHEN hops >= 0 THEN sum(clicks) OVER (PARTITION BY final_url) END::BIGINT AS final_clicks
FROM clicked LEFT JOIN ended USING (url)"""


def redirect_resolved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains and attribute each URL's clicks to its final destination."""
    history_df = read_table(spark, data_dir, "click_history")
    return traffic.count_redirected_clicks(
        history_df, read_table(spark, data_dir, "url_redirects")
    )


def click_sample_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted random sample of up to 20 clicks per URL."""
    return traffic.sample_per_url(read_clicks(spark, data_dir))


def url_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their long-run visit probability, based on visitors' page transitions."""
    return navigation.rank_pages(read_table(spark, data_dir, "web_requests"))


URL_CLICK_DEPTH_SQL = f"""WITH RECURSIVE {REQUESTS_CTE},
reached (url, depth) USING KEY (url) AS (
    (SELECT url, 0 FROM requests WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC, url LIMIT 1)
    UNION ALL
    (SELECT DISTINCT to_url, depth + 1 FROM reached JOIN moves ON from_url = reached.url
     WHERE to_url NOT IN (SELECT known.url FROM recurring.reached known)))
SELECT url, depth
FROM (SELECT url FROM requests WHERE url IS NOT NULL UNION SELECT from_url FROM moves) LEFT JOIN reached USING (url)"""


def url_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance, in clicks, from the most requested page to each page."""
    return navigation.compute_click_depths(read_table(spark, data_dir, "web_requests"))
