"""Parse each record's JSON value once, and only when the regex fast path does not apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from clickmill.functions.json_text import parse_with_checksum, unwrap_verified
from clickmill.functions.records import decode_utf8
from clickmill.functions.reuse import built_once

PAYLOAD_COLUMNS = ("payload_text", "is_plain", "payload")


def with_payload(records: DataFrame, plain_pattern: str) -> DataFrame:
    """Add the payload columns decoded from `record_value`.

    `payload_text` is the value as a string, or null if it is not valid UTF-8. `is_plain` is true if it
    matches `plain_pattern`, the format that conforming producers write; fields can then be extracted
    at about a tenth of the cost of parsing. Otherwise, `payload` is the parsed variant, or
    null if the text is not strict JSON.

    For duplicate JSON keys, the last value wins. Spark supports this only through a session config, included
    in `session.DECODING_DEFAULTS`; without it, payloads with duplicate keys are treated as invalid JSON.
    """
    for name, column in _payload_expressions(plain_pattern):
        records = records.withColumn(name, column)
    return records


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters on them do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter below the generator that produces the columns.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


@built_once
def _payload_expressions(plain_pattern: str) -> tuple[tuple[str, Column], ...]:
    text, is_plain, payload = (col(name) for name in PAYLOAD_COLUMNS)
    return (
        ("payload_text", decode_utf8(col("record_value"))),
        ("is_plain", coalesce(text.rlike(rf"\A{plain_pattern}\z"), lit(False))),
        ("payload", when(~is_plain, parse_with_checksum(text))),
        ("payload", when(~is_plain, unwrap_verified(payload, text))),
    )
