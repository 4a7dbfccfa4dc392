"""Decode records from the two result topics, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from clickmill.functions.json_text import (
    PLAIN_INTEGER_PATTERN,
    PLAIN_STRING_PATTERN,
    extract_between_quotes,
    strict_bigint,
    strict_string,
    get_field,
)
from clickmill.functions.records import decode_utf8
from clickmill.functions.reuse import built_once
from clickmill.operators.payloads import (
    PAYLOAD_COLUMNS,
    with_pushdown_barrier,
    with_payload,
)
from clickmill.sources.schemas import RESULT_RECORD_KEY
from clickmill.sources.topics import COUNTS_TOPIC, RESULT_TOPICS

# Counts far outnumber totals, so only counts get a fast path that skips the JSON parser.
_PLAIN_COUNT_PATTERN = (
    rf'\{{":?key":{PLAIN_STRING_PATTERN},":?count":{PLAIN_INTEGER_PATTERN}\}}'
)


def decode_payload_text(records: DataFrame) -> DataFrame:
    """Decode each result record's value as `payload`. Null or invalid UTF-8 gives ''; the latter sets `bad_text`."""
    text = decode_utf8(col("record_value"))
    return records.filter(col("topic").isin(*RESULT_TOPICS)).select(
        *RESULT_RECORD_KEY,
        coalesce(text, lit("")).alias("payload"),
        (col("record_value").isNotNull() & text.isNull()).alias("bad_text"),
    )


def decode_results(records: DataFrame) -> DataFrame:
    """Return the result topics' records with `url`, `n` and `readable` columns added.

    `n` is the count or the total, and `url` is the `key` field of a count. Each is null if the field is
    missing or has the wrong type. A record is `readable` if it has all the fields its topic requires.
    """
    parsed = with_payload(
        records.filter(col("topic").isin(*RESULT_TOPICS)), _PLAIN_COUNT_PATTERN
    )
    is_readable = col("n").isNotNull() & (
        col("url").isNotNull() | (col("topic") != COUNTS_TOPIC)
    )
    return (
        with_pushdown_barrier(parsed, url=_extract_url(), n=_extract_count())
        .withColumn("readable", is_readable)
        .drop(*PAYLOAD_COLUMNS)
    )


@built_once
def _extract_url() -> Column:
    text, is_plain, payload = (col(name) for name in PAYLOAD_COLUMNS)
    url = when(is_plain, extract_between_quotes(text, 3)).otherwise(
        strict_string(_get_field_with_legacy_fallback(payload, "key"))
    )
    return when(col("topic") == COUNTS_TOPIC, url)


@built_once
def _extract_count() -> Column:
    text, is_plain, payload = (col(name) for name in PAYLOAD_COLUMNS)
    plain_count = substring_index(substring_index(text, ":", -1), "}", 1).try_cast(
        "bigint"
    )
    count = when(is_plain, plain_count).otherwise(
        strict_bigint(_get_field_with_legacy_fallback(payload, "count"))
    )
    return when(col("topic") == COUNTS_TOPIC, count).otherwise(
        strict_bigint(_get_field_with_legacy_fallback(payload, "total"))
    )


def _get_field_with_legacy_fallback(payload: Column, name: str) -> Column:
    """Get a field by name, falling back to the colon-prefixed name that legacy producers write."""
    return coalesce(get_field(payload, name), get_field(payload, f":{name}"))
