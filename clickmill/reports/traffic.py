"""Click traffic reports: trending URLs, path rollups, page counts, redirect attribution and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from clickmill.functions.periods import HOUR, period_index, utc_day
from clickmill.functions.urls import (
    normalize_page_url,
    join_path_segments,
    path_segments,
    url_path,
)
from clickmill.operators.graphs import resolve_chains
from clickmill.operators.history import (
    HOURS_PER_WEEK,
    count_clicks_per_url,
    get_hour_range,
    filter_by_hours,
    filter_history_clicks,
    last_day_start,
)
from clickmill.operators.ordered import top_k
from clickmill.sources.schemas import CLICK_RECORD_KEY
from clickmill.storage import checkpoint_frame

# Additive smoothing for both weekly counts, so that a rise from 0 to 3 does not outrank one from 100 to 250.
GROWTH_SMOOTHING = 10


def find_trending_urls(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` URLs with the highest click growth between the last two full weeks."""
    end_hour = last_day_start(get_hour_range(history))
    two_week_clicks = filter_by_hours(
        filter_history_clicks(history), range(end_hour - 2 * HOURS_PER_WEEK, end_hour)
    )
    is_recent = period_index("event_time", HOUR) >= end_hour - HOURS_PER_WEEK
    url_counts = two_week_clicks.groupBy("url").agg(
        count_if(is_recent).alias("recent"), count_if(~is_recent).alias("earlier")
    )
    growth = (col("recent") + GROWTH_SMOOTHING) / (col("earlier") + GROWTH_SMOOTHING)
    sort_order = desc("growth"), desc("recent"), asc("url")
    top_urls = (
        url_counts.filter(col("recent") > 0)
        .withColumn("growth", growth)
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_urls.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def rollup_by_path_prefix(history: DataFrame) -> DataFrame:
    """Roll up `clicks` and `urls` by path `prefix` at every `depth`; `own_clicks` counts exact path matches."""
    url_counts = count_clicks_per_url(history).select(
        "clicks", path_segments(url_path(col("url"))).alias("segments")
    )
    levels = url_counts.withColumn("depth", explode(sequence(lit(0), size("segments"))))
    prefix = join_path_segments(F.slice("segments", 1, col("depth"))).alias("prefix")
    own_clicks = when(col("depth") == size("segments"), col("clicks")).otherwise(0)
    return levels.groupBy(prefix, "depth").agg(
        F.sum("clicks").alias("clicks"),
        count("*").alias("urls"),
        F.sum(own_clicks).alias("own_clicks"),
    )


def count_daily_page_clicks(history: DataFrame) -> DataFrame:
    """Count `clicks` and distinct raw URL variants (`spellings`) per day and canonical `page`."""
    raw_url_counts = (
        filter_history_clicks(history)
        .groupBy(utc_day("event_time").alias("click_day"), "url")
        .count()
    )
    return raw_url_counts.groupBy(
        "click_day", normalize_page_url(col("url")).alias("page")
    ).agg(F.sum("count").alias("clicks"), count("*").alias("spellings"))


def count_redirected_clicks(history: DataFrame, redirects: DataFrame) -> DataFrame:
    """Resolve each clicked URL to its `final_url` after redirects, with the total clicks for that destination.

    Only the latest rule for each URL applies. The results are null for redirect chains that enter a cycle.
    """
    latest_target = F.max(struct("changed_at", "rule_id", "to_url"))["to_url"]
    rules = redirects.groupBy(col("from_url").alias("source")).agg(
        latest_target.alias("target")
    )
    chains = resolve_chains(rules.filter(col("target").isNotNull()))
    has_no_redirect = col("source").isNull()
    resolved = checkpoint_frame(
        count_clicks_per_url(history)
        .join(chains.hint("merge"), col("url") == col("source"), "left")
        .select(
            "url",
            "clicks",
            when(has_no_redirect, col("url"))
            .otherwise(col("target"))
            .alias("final_url"),
            when(has_no_redirect, 0).otherwise(col("hops")).cast("int").alias("hops"),
        )
    )
    totals = resolved.groupBy("final_url").agg(F.sum("clicks").alias("final_clicks"))
    with_totals = resolved.join(
        checkpoint_frame(totals).hint("merge"), "final_url", "left"
    )
    return with_totals.select(*resolved.columns, "final_clicks")


def sample_per_url(
    clicks: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` distinct clicks per URL, each with its sampling `weight`.

    Clicks are ranked by a hash of their partition and offset, so the sample is deterministic regardless of row order.
    """
    deduplicated = clicks.select("url", *CLICK_RECORD_KEY).distinct()
    sort_keys = [xxhash64(lit(seed), *CLICK_RECORD_KEY), *map(col, CLICK_RECORD_KEY)]
    sampled = top_k(deduplicated, ["url"], sort_keys, sample_size, "draw_no").join(
        deduplicated.groupBy("url").count().hint("merge"), "url"
    )
    weight = col("count") / least("count", lit(sample_size))
    return sampled.select("url", "draw_no", *CLICK_RECORD_KEY, weight.alias("weight"))
