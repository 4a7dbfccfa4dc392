"""Decode raw click topic records into typed clicks, for both batch and streaming DataFrames.

A record is a valid click if its value is a UTF-8 JSON object with `url` and `time` fields, and its
key is null or valid JSON. Field values are not validated; they are cast leniently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    when,
)

from clickmill.functions.json_text import (
    PLAIN_INTEGER_PATTERN,
    PLAIN_STRING_PATTERN,
    extract_between_quotes,
    is_json,
    is_object,
    get_field,
    field_as_bigint,
    field_as_string,
)
from clickmill.functions.records import decode_utf8
from clickmill.functions.reuse import built_once
from clickmill.operators.payloads import (
    PAYLOAD_COLUMNS,
    with_pushdown_barrier,
    with_payload,
)

PLAIN_CLICK_FIELDS_PATTERN = (
    rf'"url":{PLAIN_STRING_PATTERN},"time":{PLAIN_INTEGER_PATTERN}'
)
_EXTRA_FIELD_PATTERN = (
    rf',"(?!url"|time")\w+":(?:{PLAIN_INTEGER_PATTERN}|{PLAIN_STRING_PATTERN})'
)
_PLAIN_CLICK_PATTERN = (
    rf"\{{{PLAIN_CLICK_FIELDS_PATTERN}(?:\}}|(?:{_EXTRA_FIELD_PATTERN}){{1,16}}\}})"
)


def inspect_records(records: DataFrame) -> DataFrame:
    """Add `reason`, which names the first failed validation check or is null for a valid click.

    Also adds `url`, `click_time` and `event_time`; the first two are only meaningful for valid clicks.
    Event time is the record timestamp, never the payload's `time` field.
    """
    parsed = with_payload(records, _PLAIN_CLICK_PATTERN).withColumn(
        "url", _extract_url()
    )
    validated = with_pushdown_barrier(parsed, reason=_rejection_reason())
    return validated.withColumns(
        {"click_time": _extract_click_time(), "event_time": col("record_ts")}
    ).drop(*PAYLOAD_COLUMNS)


def decode_clicks(records: DataFrame, fail_on_bad: bool = False) -> DataFrame:
    """Return the valid click records with `url`, `click_time` and `event_time` added.

    Invalid records are dropped. With `fail_on_bad`, they fail the query with their partition and offset.
    """
    is_click = col("reason").isNull()
    if fail_on_bad:
        message = format_string(
            "bad click record (%s) in partition %s at offset %s",
            "reason",
            "partition_no",
            "record_offset",
        )
        is_click = assert_true(is_click, message).isNull()
    return inspect_records(records).filter(is_click).drop("reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their original columns and a rejection `reason`."""
    return (
        inspect_records(records)
        .filter(col("reason").isNotNull())
        .select(*records.columns, "reason")
    )


def decode_with_rejects(records: DataFrame, *columns: str) -> DataFrame:
    """Decode in one pass, returning `columns` plus `url` for clicks and `rejected` for invalid records.

    `rejected` is a struct with the same schema as the output of `get_rejected_records`.
    """
    is_click = col("reason").isNull()
    return inspect_records(records).select(
        when(is_click, col("url")).alias("url"),
        *columns,
        when(~is_click, struct(*records.columns, "reason")).alias("rejected"),
    )


def filter_clicks(decoded: DataFrame) -> DataFrame:
    """Return the valid clicks from the output of `decode_with_rejects`."""
    return decoded.filter(col("url").isNotNull()).drop("rejected")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected records from the output of `decode_with_rejects`."""
    return decoded.filter(col("url").isNull()).select("rejected.*")


@built_once
def _extract_url() -> Column:
    text, is_plain, payload = (col(name) for name in PAYLOAD_COLUMNS)
    url = when(is_plain, extract_between_quotes(text, 3)).otherwise(
        field_as_string(payload, text, "url")
    )
    return coalesce(url, lit(""))


@built_once
def _extract_click_time() -> Column:
    text, is_plain, payload = (col(name) for name in PAYLOAD_COLUMNS)
    plain_time = btrim(extract_between_quotes(text, 6), lit(":,}")).try_cast("bigint")
    return when(is_plain, plain_time).otherwise(field_as_bigint(payload, text, "time"))


@built_once
def _rejection_reason() -> Column:
    text, is_plain, payload = (col(name) for name in PAYLOAD_COLUMNS)
    key = col("record_key")
    is_keyed_by_url = key.cast("string") == concat(lit('"'), col("url"), lit('"'))
    return (
        when(is_plain & is_keyed_by_url, lit(None))
        .when(key.isNotNull() & ~is_json(decode_utf8(key)), "bad_key")
        .when(is_plain, lit(None))
        .when(col("record_value").isNull(), "no_value")
        .when(text.isNull(), "not_utf8")
        .when(payload.isNull(), "not_json")
        .when(~is_object(text), "not_object")
        .when(get_field(payload, "url").isNull(), "no_url")
        .when(get_field(payload, "time").isNull(), "no_time")
    )
