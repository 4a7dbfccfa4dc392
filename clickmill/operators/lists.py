"""Join clicks to the URL lookup list. Null and empty entries never match, and every duplicate entry counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, nullif

from clickmill.operators.joins import MaterializedTable, materialize_table


def materialize_lookup(entries: DataFrame) -> MaterializedTable:
    """Materialize the URL list as a lookup table for streaming jobs, preserving duplicates."""
    # Convert empty entries to null so they never match. If they were filtered out instead, Spark would
    # propagate the filter to the clicks and apply it before their watermark.
    return materialize_table(entries.select(nullif("url", lit("")).alias("url")))


def count_entries_per_url(lookup: MaterializedTable) -> MaterializedTable:
    """Count `entries` per `url` in the lookup table. Joining to the result does not duplicate clicks."""
    return materialize_table(
        lookup.frame.groupBy("url").agg(count("*").alias("entries"))
    )


def join_clicks_to_lookup(clicks: DataFrame, lookup: MaterializedTable) -> DataFrame:
    """Inner join clicks to the lookup table, returning one row per matching entry and dropping unlisted clicks.

    The join is stateless, so with a large list Spark splits skewed URLs in streaming just as it does in batch.
    """
    return clicks.join(lookup.joinable, "url")


def prefilter_listed_clicks(clicks: DataFrame, entries: MaterializedTable) -> DataFrame:
    """Drop unlisted clicks if that requires no shuffle, to reduce downstream aggregation state."""
    return (
        clicks.join(entries.joinable, "url", "left_semi")
        if entries.is_small
        else clicks
    )


def get_listed_urls(entries: DataFrame) -> DataFrame:
    """Return the distinct non-empty URLs for batch jobs. Streaming jobs must use `materialize_lookup` instead."""
    return entries.filter(col("url") != "").select("url").distinct()
