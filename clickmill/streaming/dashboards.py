"""Windowed metrics for live dashboards. Each window is written once, when it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from clickmill.functions.periods import MINUTE
from clickmill.operators.joins import MaterializedTable
from clickmill.operators.ordered import top_k
from clickmill.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    Windows,
    minute_peaks,
    site_counts,
    sliding_distinct_urls,
    sliding_listed_counts,
    url_counts,
)
from clickmill.sinks.tables import ParquetTable
from clickmill.streaming.job import StreamJob

LEADERBOARD_SIZE = 10


def track_sites(
    job: StreamJob, clicks: DataFrame, windows: Windows = DEFAULT_WINDOW_CONFIG
) -> ParquetTable:
    """Track click counts per minute and source region."""
    return job.append("site_minutes", site_counts(clicks, windows).drop("window_end"))


def track_peaks(
    job: StreamJob, clicks: DataFrame, windows: Windows = DEFAULT_WINDOW_CONFIG
) -> ParquetTable:
    """Track each URL's clicks per minute and its peak count window within that minute."""
    return job.append("minute_peaks", minute_peaks(clicks, windows))


def track_url_variety(
    job: StreamJob, clicks: DataFrame, windows: Windows = DEFAULT_WINDOW_CONFIG
) -> ParquetTable:
    """Track the approximate distinct URL count per sliding window."""
    return job.append(
        "url_variety", sliding_distinct_urls(clicks, windows).drop("window_end")
    )


def track_leaders(
    job: StreamJob,
    clicks: DataFrame,
    size: int = LEADERBOARD_SIZE,
    windows: Windows = DEFAULT_WINDOW_CONFIG,
) -> ParquetTable:
    """Track the top `size` URLs by clicks per minute, breaking ties by URL in ascending order."""
    table = job.table(
        "leaderboard", "window_start timestamp, place int, url string, clicks bigint"
    )

    # All counts for a minute are emitted from the state store in one micro-batch, so ranking per batch is correct.
    def write_top_urls(counts_df: DataFrame, batch_id: int) -> None:
        table.put_batch(
            top_k(counts_df, ["window_start"], [desc("clicks"), asc("url")], size),
            batch_id,
        )

    job.for_each_batch(
        "leaderboard",
        url_counts(clicks, MINUTE, disorder=windows.disorder),
        write_top_urls,
    )
    return table


def track_shares(
    job: StreamJob,
    clicks: DataFrame,
    lookup: MaterializedTable,
    windows: Windows = DEFAULT_WINDOW_CONFIG,
) -> ParquetTable:
    """Track each lookup URL's `share` of all clicks per sliding window. The total includes URLs not in `lookup`."""
    table = job.table(
        "shares",
        "window_start timestamp, url string, clicks bigint, total bigint, share double",
    )

    # Each window has one row per lookup URL and one null-URL row for all others, regardless of traffic volume.
    def write_shares(counts_df: DataFrame, batch_id: int) -> None:
        with_total_df = counts_df.withColumn(
            "total", F.sum("clicks").over(Window.partitionBy("window_start"))
        )
        matched_df = with_total_df.filter(col("url").isNotNull())
        table.put_batch(
            matched_df.withColumn("share", col("clicks") / col("total")), batch_id
        )

    job.for_each_batch(
        "shares", sliding_listed_counts(clicks, lookup, windows), write_shares
    )
    return table
