"""Encode clicks and windowed aggregates as keyed JSON records for their topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, crc32, expr, lit

from clickmill.functions.json_text import encode_json_object, encode_json_string
from clickmill.functions.records import make_header

CLICK_PARTITIONS = 4

# The (name, value) header added to click records when no headers are specified.
DEFAULT_HEADER = ("header_key", "header_value")


def is_publishable() -> Column:
    """Check that a click has a URL and a non-negative time, since the wire format is unsigned."""
    return (
        col("url").isNotNull()
        & col("click_time").isNotNull()
        & (col("click_time") >= 0)
    )


def partition_for_key(key: Column, partitions: Column | int) -> Column:
    """Assign a partition from the CRC-32 of the key bytes, so clicks for the same URL stay in order."""
    return crc32(key) % partitions


def click_records(
    clicks: DataFrame,
    headers: Mapping[str, Column] | None = None,
    partitions: int = CLICK_PARTITIONS,
) -> DataFrame:
    """Encode each click as a record keyed by its JSON-encoded URL and timestamped with its event time."""
    if headers is None:
        headers = {DEFAULT_HEADER[0]: lit(DEFAULT_HEADER[1])}
    key = col("quoted_url")
    return clicks.withColumn("quoted_url", encode_json_string(col("url"))).select(
        partition_for_key(key.cast("binary"), partitions).alias("partition_no"),
        *_build_record_columns(
            key, {"url": key, "time": col("click_time")}, "event_time"
        ),
        array(*(make_header(name, value) for name, value in headers.items())).alias(
            "headers"
        ),
    )


def encode_count_records(counts: DataFrame, colon_names: bool = False) -> DataFrame:
    """Encode each row of `url_counts` as `{"key": url, "count": n}`, keyed by the unquoted URL.

    The payload does not identify the window; the record timestamp is the window end. `colon_names`
    prefixes field names with a colon, for consumers of the legacy format.
    """
    fields = {"key": encode_json_string(col("url")), "count": col("clicks")}
    return counts.select(
        *_build_record_columns(col("url"), fields, "window_end", colon_names)
    )


def encode_total_records(totals: DataFrame, colon_names: bool = False) -> DataFrame:
    """Encode each row of `sliding_totals` as `{"total": n}`. Random keys distribute records across partitions."""
    return totals.select(
        *_build_record_columns(
            expr("uuid()"), {"total": col("total")}, "window_end", colon_names
        )
    )


def _build_record_columns(
    key: Column,
    fields: dict[str, Column],
    timestamp_col: str,
    colon_names: bool = False,
) -> list[Column]:
    value = encode_json_object(
        {(":" if colon_names else "") + name: column for name, column in fields.items()}
    )
    return [
        key.cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
        col(timestamp_col).alias("record_ts"),
    ]
