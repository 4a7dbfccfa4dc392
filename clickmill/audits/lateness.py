"""Audits of late-arriving records and their impact on the windowed counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from clickmill.functions.periods import (
    DAY,
    HOUR,
    millis_between,
    period_index,
    period_start,
    add_seconds,
    utc_day,
)
from clickmill.operators.decode import decode_clicks
from clickmill.operators.joins import materialize_table
from clickmill.operators.lines import parse_stdout_lines
from clickmill.operators.ordered import OFFSET_BLOCK_BITS, with_preceding_aggregates
from clickmill.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    Windows,
    exact_sliding_totals,
)
from clickmill.sources.schemas import CLICK_RECORD_KEY
from clickmill.storage import checkpoint_frame, checkpoint_with_metrics

CANDIDATE_DELAYS = (0, 5, 20, 60, 300, 3600)
REPORT_HOURS = (0, 1, 6, 12)

# The rank error of an approximate quantile is at most the record count divided by this value.
_QUANTILE_ACCURACY = 2000

_NEVER_CLOSED = 2**63 - 1
_STEP_BLOCK_BITS = 14


def find_late_clicks(
    clicks: DataFrame, disorder: int = DEFAULT_WINDOW_CONFIG.disorder
) -> DataFrame:
    """Return distinct clicks more than `disorder` seconds older than a preceding click in their partition.

    Duplicates do not affect a running maximum, so only the few late rows are deduplicated.
    """
    projected = checkpoint_frame(clicks.select(*CLICK_RECORD_KEY, "url", "event_time"))
    with_running_max = with_preceding_aggregates(
        projected,
        ["partition_no"],
        col("record_offset"),
        OFFSET_BLOCK_BITS,
        {"newest_before": (F.max, "event_time")},
    )
    late_clicks = with_running_max.filter(
        col("newest_before") > add_seconds("event_time", disorder)
    ).distinct()
    return late_clicks.withColumn(
        "behind_ms", millis_between("event_time", "newest_before")
    )


def count_dropped_by_watermark(
    records: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    window: int = DEFAULT_WINDOW_CONFIG.listed,
    per_partition: bool = False,
) -> DataFrame:
    """Count the clicks in `records` that would be dropped as late for each watermark delay, in seconds.

    As in Spark, a window closes when a click arrives with an event time `delay` past the window end. With
    `per_partition`, it stays open until every partition has delivered such a click. Duplicates are counted,
    as in the window job. Clicks are joined to a table of window close times to avoid shuffling them.
    """
    step = gcd(window, *delays)
    reader_id = col("partition_no") if per_partition else lit(0)
    steps = (
        decode_clicks(records)
        .groupBy(
            reader_id.alias("reader"), period_index("event_time", step).alias("step_no")
        )
        .agg(
            unix_micros(F.min("received_at")).alias("first_received"),
            count("*").alias("clicks"),
        )
    )
    steps, metrics = checkpoint_with_metrics(steps, clicks=F.sum("clicks"))
    close_times = materialize_table(_window_close_times(steps, step, window, delays))
    is_dropped = {
        delay: unix_micros("received_at") > col(f"closed_{delay}") for delay in delays
    }
    joined = records.withColumn("window_no", period_index("record_ts", window)).join(
        close_times.joinable, "window_no"
    )
    dropped_per_window = (
        decode_clicks(joined.filter(is_dropped[min(delays)]))
        .groupBy("window_no")
        .agg(
            *(
                count_if(condition).alias(f"lost_{delay}")
                for delay, condition in is_dropped.items()
            )
        )
    )
    delay_stats = (
        struct(
            lit(delay).alias("delay_seconds"),
            lit(metrics["clicks"] or 0).cast("bigint").alias("clicks"),
            coalesce(F.sum(f"lost_{delay}"), lit(0)).alias("lost_clicks"),
            count_if(col(f"lost_{delay}") > 0).alias("windows_affected"),
        )
        for delay in is_dropped
    )
    return dropped_per_window.agg(array(*delay_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def delivery_latency_stats(records: DataFrame) -> DataFrame:
    """Return approximate latency quantiles and the exact maximum per partition and arrival hour.

    Latency is measured from the producer timestamp to arrival. Every delivery counts, including duplicates.
    """
    latency_ms = millis_between("record_ts", "received_at")
    hourly_stats = records.groupBy(
        "partition_no", period_start("received_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("records"),
        percentile_approx(latency_ms, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max(latency_ms).alias("max_ms"),
    )
    quantiles = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
    )
    return hourly_stats.select(
        "partition_no", "hour_start", "records", *quantiles, "max_ms"
    )


def find_total_mismatches(
    published: DataFrame, clicks: DataFrame, windows: Windows = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return closed sliding windows whose `published` total differs from the `exact` click count.

    The stream drops late clicks and double-counts redelivered ones, whereas `clicks` holds everything received
    so far. `published` has one row per window. A window is closed if it ends no later than the last
    published window. A window that was never published gets a published total of 0.
    """
    exact_totals = exact_sliding_totals(clicks, windows)
    closed_windows = exact_totals.filter(
        col("window_end") <= published.select(F.max("window_end")).scalar()
    )
    window_cols = "window_start", "window_end"
    combined = published.selectExpr(
        *window_cols, "total AS published", "0L AS exact"
    ).unionByName(
        closed_windows.selectExpr(*window_cols, "0L AS published", "total AS exact")
    )
    comparison = combined.groupBy(*window_cols).agg(
        *(F.sum(name).alias(name) for name in ("published", "exact"))
    )
    return comparison.filter(col("published") != col("exact"))


def daily_report_completeness(
    lines: DataFrame, hours: Sequence[int] = REPORT_HOURS
) -> DataFrame:
    """Measure how long after midnight a daily report must wait for each region's stdout logs.

    Returns one row per day and site with the total `clicks`, the number still missing N hours after the end
    of the day (`missing_after_Nh`), and the collection time of the last click (`complete_at`).
    """
    clicks = parse_stdout_lines(lines).filter(col("event_time").isNotNull())
    deduplicated = clicks.select(
        "line_id", "site", "collected_at", period_start("event_time", DAY).alias("day")
    ).distinct()
    missing_counts = (
        count_if(col("collected_at") > add_seconds("day", DAY + hour * HOUR)).alias(
            f"missing_after_{hour}h"
        )
        for hour in hours
    )
    return deduplicated.groupBy(utc_day("day").alias("click_day"), "site").agg(
        count("*").alias("clicks"),
        *missing_counts,
        F.max("collected_at").alias("complete_at"),
    )


def _window_close_times(
    steps: DataFrame, step: int, window: int, delays: Sequence[int]
) -> DataFrame:
    """Return, per `window_no` and delay, when the last reader first saw an event time that far past the window.

    The window thresholds and `_step_advance_times` are unioned and scanned in step order, block by block. This
    takes a few rows per `step` seconds of event time, regardless of the number of clicks and readers.
    """
    thresholds = (
        steps.select(floor(col("step_no") / (window // step)).alias("window_no"))
        .distinct()
        .withColumn("delay", explode(lit(list(delays))))
        .withColumn("step_no", expr(f"((window_no + 1) * {window} + delay) DIV {step}"))
    )
    timeline = checkpoint_frame(
        thresholds.unionByName(_step_advance_times(steps), allowMissingColumns=True)
    )
    close_times = with_preceding_aggregates(
        timeline, [], col("step_no"), _STEP_BLOCK_BITS, {"closed": (F.max, "passed")}
    )
    close_time_cols = (
        F.max(when(col("delay") == delay, col("closed"))).alias(f"closed_{delay}")
        for delay in {*delays}
    )
    return (
        close_times.filter(col("window_no").isNotNull())
        .groupBy("window_no")
        .agg(*close_time_cols)
    )


def _step_advance_times(steps: DataFrame) -> DataFrame:
    """Return, per `step_no`, when the last reader with clicks in that step advanced to a later one (`passed`).

    A sentinel step that sorts first covers the time until every reader has received its first click.
    """
    aggregations = {"passed": (F.min, "first_received")}
    with_next_arrival = with_preceding_aggregates(
        steps, ["reader"], -col("step_no"), _STEP_BLOCK_BITS, aggregations
    )
    advance_times = with_next_arrival.select(
        "step_no", coalesce("passed", lit(_NEVER_CLOSED)).alias("passed")
    )
    start_times = steps.groupBy("reader").agg(F.min("first_received").alias("passed"))
    combined = advance_times.union(start_times.select(lit(-_NEVER_CLOSED), "passed"))
    return combined.groupBy("step_no").agg(F.max("passed").alias("passed"))
