"""Column helpers for the binary payloads and headers of Kafka-style records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    get,
    lit,
    octet_length,
    reverse,
    size,
    struct,
    try_validate_utf8,
)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for null or invalid input."""
    return try_validate_utf8(data.cast("string"))


def byte_length(data: Column | str) -> Column:
    """Return the length in bytes, as a bigint so that sums do not overflow."""
    return octet_length(data).cast("bigint")


def make_header(name: str, value: Column) -> Column:
    """Build a record header with `value` encoded as UTF-8."""
    return struct(
        lit(name).alias("hdr_key"),
        value.cast("string").cast("binary").alias("hdr_value"),
    )


def get_last_header(headers: Column, name: str) -> Column:
    """Return the decoded value of the last header named `name`, or null if it is missing, null or invalid UTF-8."""
    position_from_end = array_position(reverse(headers["hdr_key"]), name).cast("int")
    return decode_utf8(get(headers["hdr_value"], size(headers) - position_from_end))
