"""Gap-based session windows for visitor sessionization and URL inactivity detection.

Spark's watermark has millisecond precision and closes a session as soon as it reaches the session's end,
although an event at exactly that time would still extend it. Sessions therefore use a `clock` column that
scales event time by 1000 (one millisecond per microsecond), with the watermark delayed by one extra
tick. A session then closes exactly when no event within the allowed lateness can extend it.

The scaled clock covers 290 years, from 1900 to 2190. A timestamp outside that range fails the query with an explicit error.
"""

from __future__ import annotations

from calendar import timegm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, struct, timestamp_millis

from clickmill.functions.periods import (
    MICROS_PER_SECOND,
    MINUTE,
    checked_epoch_micros,
    add_seconds,
)
from clickmill.operators.joins import MaterializedTable
from clickmill.operators.lists import count_entries_per_url, prefilter_listed_clicks
from clickmill.operators.windows import DEFAULT_WINDOW_CONFIG

VISIT_GAP_SECONDS = 30 * MINUTE
INACTIVITY_GAP_SECONDS = 5 * MINUTE

_CLOCK_START, _CLOCK_END = (
    timegm((year, 1, 1, 0, 0, 0)) * MICROS_PER_SECOND for year in (1900, 2190)
)


def sessionize_requests(
    requests: DataFrame,
    gap_seconds: int = VISIT_GAP_SECONDS,
    watermark_delay: int = DEFAULT_WINDOW_CONFIG.disorder,
) -> DataFrame:
    """Return one row per visitor session, in which consecutive requests are at most `gap_seconds` apart.

    Duplicate requests count once, and requests with a null `visitor_id` are dropped.
    """
    with_visitor = requests.filter(col("visitor_id").isNotNull())
    watermarked = _with_session_watermark(with_visitor, "requested_at", watermark_delay)
    # Unlike streaming `dropDuplicates`, an aggregation removes duplicates before the shuffle.
    deduplicated = watermarked.groupBy("clock", "request_id", "visitor_id", "url").agg(
        F.min("requested_at").alias("requested_at")
    )
    sort_key = struct("requested_at", "request_id", "url")
    sessions = deduplicated.groupBy("visitor_id", _session_window(gap_seconds)).agg(
        F.min(sort_key).alias("entry"),
        F.max(sort_key).alias("exit"),
        count("*").alias("requests"),
    )
    return sessions.select(
        "visitor_id",
        col("entry.requested_at").alias("started_at"),
        col("exit.requested_at").alias("ended_at"),
        "requests",
        col("entry.url").alias("entry_url"),
        col("exit.url").alias("exit_url"),
    )


def detect_inactivity(
    clicks: DataFrame,
    lookup: MaterializedTable,
    gap_seconds: int = INACTIVITY_GAP_SECONDS,
    watermark_delay: int = DEFAULT_WINDOW_CONFIG.disorder,
) -> DataFrame:
    """Return an alert row each time a listed URL goes `gap_seconds` without a click.

    In streaming mode, clicks on any URL advance the watermark, so a URL that stays inactive is also reported.
    """
    entry_counts = count_entries_per_url(lookup)
    watermarked = prefilter_listed_clicks(
        _with_session_watermark(
            clicks.select("url", "event_time"), "event_time", watermark_delay
        ),
        entry_counts,
    )
    sessions = watermarked.groupBy("url", _session_window(gap_seconds)).agg(
        F.max("event_time").alias("last_click")
    )
    listed_sessions = sessions.join(entry_counts.joinable, "url")
    return listed_sessions.select(
        "url", "last_click", add_seconds("last_click", gap_seconds).alias("alert_at")
    )


def _with_session_watermark(
    events: DataFrame, timestamp_col: str, watermark_delay: int
) -> DataFrame:
    ticks = (
        checked_epoch_micros(timestamp_col, _CLOCK_START, _CLOCK_END) - _CLOCK_START + 1
    )
    scaled_delay = f"{watermark_delay * MICROS_PER_SECOND + 1} milliseconds"
    return events.withColumn("clock", timestamp_millis(ticks)).withWatermark(
        "clock", scaled_delay
    )


def _session_window(gap_seconds: int) -> Column:
    return session_window("clock", f"{gap_seconds * MICROS_PER_SECOND} milliseconds")
