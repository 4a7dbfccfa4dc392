"""Fixed-size sketches for approximate queries over any number of URLs or visitors.

The frequent-items summary follows Misra and Gries (1982), merged as in Agarwal et al., "Mergeable
Summaries" (2012). The count-min sketch follows Cormode and Muthukrishnan (2005).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nth_value,
    pmod,
    posexplode,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from clickmill.functions.periods import utc_day
from clickmill.operators.windows import SKETCH_BITS

FREQUENT_URL_COUNTERS = 2000

# The probability of overestimating by more than 0.1% of the day's clicks is below (1000 / 8192) ** 4.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 8192


def merge_frequent_urls(
    summaries: DataFrame, counters: int = FREQUENT_URL_COUNTERS
) -> DataFrame:
    """Merge (`url`, `estimate`, `seen`) rows into at most `counters` URL rows plus a total row.

    A single click is (url, 1, 1). The total row has a null URL and holds the overall click count in `seen`.
    Estimates never exceed the true count and undercount by at most `seen / (counters + 1)`,
    regardless of how many times summaries are merged.
    """
    url_sums = summaries.groupBy("url").agg(
        F.sum("estimate").alias("estimate"), F.sum("seen").alias("seen")
    )
    with_total = url_sums.rollup("url").agg(
        grouping("url").alias("is_total"),
        F.sum("estimate").alias("estimate"),
        F.sum("seen").alias("seen"),
    )
    sort_order = desc("is_total"), desc("estimate"), asc("url")
    top_rows = with_total.orderBy(*sort_order).limit(counters + 2)
    unbounded_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff_estimate = coalesce(
        nth_value("estimate", counters + 2).over(unbounded_window), lit(0)
    )
    is_total = col("is_total") == 1
    decremented = top_rows.select(
        "url",
        when(is_total, 0)
        .otherwise(col("estimate") - cutoff_estimate)
        .alias("estimate"),
        when(is_total, col("seen")).otherwise(0).alias("seen"),
    )
    return decremented.filter((col("estimate") > 0) | (col("seen") > 0))


def find_heavy_hitters(
    summary: DataFrame, share: float, counters: int = FREQUENT_URL_COUNTERS
) -> DataFrame:
    """Return every URL with at least `share` of `total`. False positives fall short by at most 1 / `counters`."""
    with_total = summary.withColumn("total", F.sum("seen").over(Window.partitionBy()))
    may_reach_share = col("estimate") >= col("total") * (share - 1 / counters)
    return with_total.filter(col("url").isNotNull() & may_reach_share).select(
        "url", "estimate", "total"
    )


def build_daily_count_min(history: DataFrame) -> DataFrame:
    """Build a daily count-min sketch of URL clicks, as (`click_day`, `layer`, `cell`, `clicks`) rows.

    Empty cells are omitted, so each day has at most depth * width rows.
    """
    daily_counts = history.groupBy(utc_day("event_time").alias("click_day"), "url").agg(
        count("*").alias("clicks")
    )
    hashed = daily_counts.select("click_day", "clicks", explode_count_min_cells())
    return hashed.groupBy("click_day", "layer", "cell").agg(
        F.sum("clicks").alias("clicks")
    )


def explode_count_min_cells() -> Column:
    """Return a generator expression that hashes a row's URL to one `cell` per `layer` of the sketch."""
    cells = (
        pmod(xxhash64(lit(layer), "url"), lit(COUNT_MIN_WIDTH))
        for layer in range(COUNT_MIN_DEPTH)
    )
    return posexplode(array(*cells)).alias("layer", "cell")


def query_count_min(sketch: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the click `estimate` and exact `day_total` per URL and day of the sketch. `urls` must be distinct."""
    first_layer = sketch.filter(col("layer") == 0)
    first_day, last_day = first_layer.agg(
        unix_date(F.min("click_day")), unix_date(F.max("click_day"))
    ).first()
    days = explode(sequence(lit(first_day).cast("int"), lit(last_day).cast("int")))
    day_totals = first_layer.groupBy("click_day").agg(
        F.sum("clicks").alias("day_total")
    )
    probes = (
        urls.select("url", days.alias("day_no"))
        .select("url", date_from_unix_date("day_no").alias("click_day"))
        .join(day_totals, "click_day")
        .select("*", explode_count_min_cells())
    )
    return (
        probes.join(sketch, ["click_day", "layer", "cell"], "left")
        .groupBy("click_day", "url", "day_total")
        .agg(F.min(coalesce("clicks", lit(0))).alias("estimate"))
        .select("click_day", "url", "estimate", "day_total")
    )


def build_daily_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Compute the exact `requests` count and a HyperLogLog `sketch` of visitors per URL and `request_day`."""
    valid_requests = requests.filter(
        col("url").isNotNull() & col("visitor_id").isNotNull()
    )
    deduplicated = valid_requests.select(
        "request_id", "url", "visitor_id", utc_day("requested_at").alias("request_day")
    ).distinct()
    return deduplicated.groupBy("url", "request_day").agg(
        count("*").alias("requests"),
        hll_sketch_agg("visitor_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_weekly_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate each URL's distinct visitors per day (`visitors`) and over the trailing 7 days (`visitors_7d`)."""
    trailing_week = (
        Window.partitionBy("url").orderBy(unix_date("request_day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "url",
        "request_day",
        "requests",
        hll_sketch_estimate("sketch").alias("visitors"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_week)).alias(
            "visitors_7d"
        ),
    )
