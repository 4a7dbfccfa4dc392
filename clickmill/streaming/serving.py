"""Serving tables of all-time aggregates, updated incrementally from a stream.

These jobs use no watermark or Spark state store, so late clicks are never dropped. Each
micro-batch is aggregated and upserted into the stored table exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.functions.records import decode_utf8
from clickmill.operators import sketches, summaries
from clickmill.operators.decode import inspect_records
from clickmill.operators.joins import MembershipIndex
from clickmill.operators.results import decode_results
from clickmill.sinks.versions import UpsertTable
from clickmill.sources.topics import COUNTS_TOPIC
from clickmill.streaming.job import StreamJob


def keep_grand_total(job: StreamJob, records: DataFrame) -> UpsertTable:
    """Maintain a single-row table with the `total` click count and the number of `rejected` records."""
    is_click = col("reason").isNull().cast("bigint")
    increments = inspect_records(records).select(
        is_click.alias("total"), (1 - is_click).alias("rejected")
    )
    return _materialize_upsert_table(
        job, "grand_total", increments, summaries.merge_grand_totals
    )


def keep_url_totals(job: StreamJob, clicks: DataFrame) -> UpsertTable:
    """Maintain each url's `clicks` count and its `first_click` and `last_click` event times."""
    increments = clicks.selectExpr(
        "url", "1L AS clicks", "event_time AS first_click", "event_time AS last_click"
    )
    return _materialize_upsert_table(
        job, "url_totals", increments, summaries.merge_url_totals
    )


def keep_popularity(
    job: StreamJob, clicks: DataFrame, half_life: int = summaries.HALF_LIFE_SECONDS
) -> UpsertTable:
    """Maintain each url's exponentially decayed `score` as of its latest click. `half_life` is in seconds."""
    increments = clicks.selectExpr("url", "event_time AS scored_at", "1D AS score")
    return _materialize_upsert_table(
        job,
        "popularity",
        increments,
        partial(summaries.merge_decayed_scores, half_life=half_life),
    )


def keep_frequent_urls(
    job: StreamJob, clicks: DataFrame, counters: int = sketches.FREQUENT_URL_COUNTERS
) -> UpsertTable:
    """Maintain a frequent-items sketch of at most `counters` urls. Query it with `sketches.find_heavy_hitters`."""
    increments = clicks.selectExpr("url", "1L AS estimate", "1L AS seen")
    return _materialize_upsert_table(
        job,
        "frequent_urls",
        increments,
        partial(sketches.merge_frequent_urls, counters=counters),
    )


def materialize_new_urls(
    job: StreamJob, clicks: DataFrame, history: DataFrame
) -> UpsertTable:
    """Maintain a table of clicked urls that are absent from `history`, with their `first_received` time."""
    known_urls = MembershipIndex(history.select("url"))
    merge_fn = summaries.merge_first_sightings
    table = UpsertTable(
        job.spark,
        job.path("new_urls"),
        "url string, first_received timestamp",
        merge_fn,
    )

    def upsert_new_urls(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(known_urls.without_matches(merge_fn(batch_df)), batch_id)

    job.for_each_batch(
        "new_urls",
        clicks.selectExpr("url", "received_at AS first_received"),
        upsert_new_urls,
    )
    return table


def keep_latest_counts(job: StreamJob, records: DataFrame) -> UpsertTable:
    """Maintain the latest count published for each url key. Read the table with `get_active_counts`.

    A tombstone (null value) deletes the url. Records whose value contains no count are ignored.
    """
    changes = (
        decode_results(records.filter(col("topic") == COUNTS_TOPIC))
        .filter(col("record_value").isNull() | col("n").isNotNull())
        .withColumn("url", decode_utf8(col("record_key")))
        .filter(col("url").isNotNull())
        .selectExpr(
            "url",
            "record_ts AS updated_at",
            "partition_no",
            "record_offset",
            "n AS latest_count",
        )
    )
    return _materialize_upsert_table(
        job, "latest_counts", changes, summaries.merge_latest_counts
    )


def get_active_counts(latest_counts: UpsertTable) -> DataFrame:
    """Return the counts maintained by `keep_latest_counts`, excluding deleted urls."""
    return (
        latest_counts.read()
        .filter(col("latest_count").isNotNull())
        .select("url", "latest_count", "updated_at")
    )


def _materialize_upsert_table(
    job: StreamJob, name: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> UpsertTable:
    table = UpsertTable(job.spark, job.path(name), df.schema, merge_fn)
    job.for_each_batch(name, df, table.upsert)
    return table
