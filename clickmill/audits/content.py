"""Audits of record content: partition keys, clock skew, payload fields and result reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    parse_json,
    unix_seconds,
    when,
)

from clickmill.functions.json_text import json_kind, decode_json_string
from clickmill.functions.periods import HOUR, MINUTE, period_start, add_seconds
from clickmill.operators.decode import PLAIN_CLICK_FIELDS_PATTERN
from clickmill.operators.offsets import count_distinct_offsets
from clickmill.operators.payloads import with_payload
from clickmill.operators.results import decode_results
from clickmill.operators.windows import DEFAULT_WINDOW_CONFIG, Windows
from clickmill.sources.schemas import CLICK_RECORD_KEY, RESULT_RECORD_KEY
from clickmill.sources.topics import COUNTS_TOPIC

# In epoch seconds this would be the year 5138, so values at or above it are treated as milliseconds.
_MIN_EPOCH_MILLIS = 100_000_000_000


def find_partition_key_violations(clicks: DataFrame) -> DataFrame:
    """Return URLs with no ordering guarantee: their clicks span partitions or are not all keyed by URL."""
    key = col("record_key")
    key_status = (
        when(key.isNull(), "unkeyed")
        .when(decode_json_string(key.cast("string")) == col("url"), "keyed")
        .otherwise("miskeyed")
    )
    counts = count_distinct_offsets(
        clicks.withColumn("keying", key_status),
        ["url", "keying", "partition_no"],
        "clicks",
    )
    violation_counts = (
        F.sum(when(col("keying") == violation, col("clicks")).otherwise(0)).alias(
            violation
        )
        for violation in ("unkeyed", "miskeyed")
    )
    url_stats = counts.groupBy("url").agg(
        F.sum("clicks").alias("clicks"),
        *violation_counts,
        count_distinct("partition_no").alias("partition_count"),
    )
    return url_stats.filter("unkeyed > 0 OR miskeyed > 0 OR partition_count > 1")


def audit_clock_skew(
    clicks: DataFrame, tolerance: int = DEFAULT_WINDOW_CONFIG.disorder
) -> DataFrame:
    """Count clicks per arrival hour, classified by the skew between payload `time` and record timestamp."""
    payload_time = col("click_time")
    record_time = unix_seconds("event_time")
    skew_status = (
        when(payload_time <= 0, "unset")
        .when(payload_time >= _MIN_EPOCH_MILLIS, "milliseconds")
        .when(payload_time > record_time + tolerance, "ahead")
        .when(payload_time < record_time - tolerance, "behind")
        .otherwise("in_step")
    )
    classified = clicks.withColumns(
        {"hour_start": period_start("received_at", HOUR), "verdict": skew_status}
    )
    return count_distinct_offsets(classified, ["hour_start", "verdict"], "clicks")


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per top-level payload field and JSON type."""
    fields_type = "map<string, variant>"
    plain_click_fields = parse_json(lit('{"url":"","time":0}')).cast(fields_type)
    fields = when(col("is_plain"), plain_click_fields).otherwise(
        col("payload").try_cast(fields_type)
    )
    exploded = (
        with_payload(records, rf"\{{{PLAIN_CLICK_FIELDS_PATTERN}\}}")
        .select(
            *CLICK_RECORD_KEY,
            "received_at",
            explode(fields).alias("member_name", "content"),
        )
        .withColumn("json_kind", json_kind(col("content")))
    )
    time_range_aggs = {
        "first_seen": (F.min, "received_at"),
        "last_seen": (F.max, "received_at"),
    }
    return count_distinct_offsets(
        exploded, ["member_name", "json_kind"], extremes=time_range_aggs
    )


def reconcile_results(
    records: DataFrame, windows: Windows = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Reconcile the published counts with the published totals for each minute.

    A total is emitted `disorder` seconds after its window, and overlapping windows count each click
    several times. `difference` corrects for both, so it reveals lost or resent results. Sums that
    overflow 64 bits are null.
    """
    is_count = col("topic") == COUNTS_TOPIC
    aligned_ts = when(is_count, col("record_ts")).otherwise(
        add_seconds("record_ts", -windows.disorder)
    )
    results = decode_results(records).filter(col("n").isNotNull())
    deduplicated = results.select(
        *RESULT_RECORD_KEY, period_start(aligned_ts, MINUTE).alias("minute_start"), "n"
    ).distinct()
    result_value = col("n").cast("decimal(19, 0)")
    counts, totals = (
        F.sum(when(condition, result_value).otherwise(0))
        for condition in (is_count, ~is_count)
    )
    difference = counts * windows.total / windows.total_slide - totals
    sums = {"counts_sum": counts, "totals_sum": totals, "difference": difference}
    return deduplicated.groupBy("minute_start").agg(
        *(value.try_cast("bigint").alias(name) for name, value in sums.items())
    )
