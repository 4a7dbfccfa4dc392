"""Daily reports on the web logs. Duplicate requests are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from clickmill.functions.periods import utc_day
from clickmill.functions.urls import url_host
from clickmill.operators.joins import materialize_table
from clickmill.operators.moves import is_move

# HTTP status codes for Not Found and Gone.
MISSING_PAGE_STATUSES = (404, 410)


def summarize_site_traffic(loaded_requests: DataFrame) -> DataFrame:
    """Count `requests`, identified `visitors` and `failed` requests per day and site.

    `loaded_requests` must be deduplicated and include `request_day`, like the table from `load_web_requests`.
    """
    visitor_stats = loaded_requests.groupBy("request_day", "site", "visitor_id").agg(
        count("*").alias("requests"),
        count_if(col("status_code") >= 400).alias("failed"),
    )
    return visitor_stats.groupBy("request_day", "site").agg(
        F.sum("requests").alias("requests"),
        count("visitor_id").alias("visitors"),
        F.sum("failed").alias("failed"),
    )


def summarize_traffic_sources(requests: DataFrame) -> DataFrame:
    """Return the inbound `requests` and the most frequent `landing_url` per day and traffic `source`.

    The source is the referrer's host, 'direct' if there is no referrer, or 'unknown' if it has no host.
    """
    referrer = coalesce("referrer", lit(""))
    source = when(referrer == "", "direct").otherwise(
        coalesce(url_host(referrer), lit("unknown"))
    )
    inbound_requests = requests.filter(
        col("url").isNotNull() & ~referrer.startswith("/")
    )
    landing_counts = (
        _deduplicate_requests(
            inbound_requests, _request_day(), source.alias("source"), "url"
        )
        .groupBy("request_day", "source", "url")
        .count()
    )
    top_landing = F.min(struct((-col("count")).alias("minus"), "url"))
    return landing_counts.groupBy("request_day", "source").agg(
        F.sum("count").alias("requests"),
        top_landing["url"].alias("landing_url"),
        (-top_landing["minus"]).alias("landing_requests"),
    )


def find_broken_links(requests: DataFrame) -> DataFrame:
    """Find internal links whose most recent request returned 404 or 410.

    Each has its request count (`moves`), its 404/410 count (`misses`), and `first_miss` and `last_miss` timestamps.
    """
    link_requests = requests.filter(is_move() & col("status_code").isNotNull())
    miss_time = when(
        col("status_code").isin(*MISSING_PAGE_STATUSES), col("requested_at")
    ).alias("miss")
    deduplicated = _deduplicate_requests(
        link_requests,
        col("referrer").alias("from_url"),
        col("url").alias("to_url"),
        "requested_at",
        miss_time,
    )
    links = deduplicated.groupBy("from_url", "to_url").agg(
        count("*").alias("moves"),
        count("miss").alias("misses"),
        F.min("miss").alias("first_miss"),
        F.max("miss").alias("last_miss"),
        F.max("requested_at").alias("last_move"),
    )
    return links.filter(col("last_miss") == col("last_move")).drop("last_move")


def count_requests_by_visitor_type(requests: DataFrame, robots: DataFrame) -> DataFrame:
    """Count requests per day and URL as `by_people`, `by_robots` or `anonymous`. `robots` lists bot visitor IDs."""
    robot_lookup = materialize_table(
        robots.select("visitor_id", lit(True).alias("is_robot")).distinct()
    )
    deduplicated = _deduplicate_requests(
        requests.filter(col("url").isNotNull()), _request_day(), "url", "visitor_id"
    )
    request_counts = (
        deduplicated.groupBy("request_day", "url", "visitor_id")
        .count()
        .join(robot_lookup.joinable, "visitor_id", "left")
    )
    is_known = col("visitor_id").isNotNull()
    is_robot = col("is_robot").isNotNull()
    visitor_types = {
        "by_people": is_known & ~is_robot,
        "by_robots": is_robot,
        "anonymous": ~is_known,
    }
    return request_counts.groupBy("request_day", "url").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in visitor_types.items()
        )
    )


def _request_day() -> Column:
    return utc_day("requested_at").alias("request_day")


def _deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    return requests.select("request_id", *columns).distinct()
