"""Strict JSON parsing, lenient type coercion of parsed values, and compact JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Regular expressions for JSON values that need no parser: a string without escapes, and a
# non-negative integer short enough to fit in 64 bits.
PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
PLAIN_INTEGER_PATTERN = r"(?:0|[1-9][0-9]{0,17})"

# Matches each digit after the first 19 significant digits. Zeroing them lets the number fit a decimal without rounding.
_EXCESS_DIGIT_PATTERN = r"(\A-?[0.]*+(?:[0-9]\.?){19}|\G(?!\A)\.?)[0-9]"


def parse_with_checksum(text: Column) -> Column:
    """Parse `[text, checksum]` as a variant, where the checksum is a hash of the text.

    Spark's parser stops after the first value and ignores trailing content. The checksum is parsed
    as the second element only if the text is exactly one JSON value; `unwrap_verified` checks that.
    """
    return try_parse_json(concat(lit("["), text, lit(","), _checksum(text), lit("]")))


def unwrap_verified(envelope: Column, text: Column) -> Column:
    """Return the variant that `parse_with_checksum` parsed from `text`, or null if the text is not strict JSON."""
    return when(
        _checksum_matches(envelope, text), try_variant_get(envelope, "$[0]", "variant")
    )


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value. Null input yields false."""
    return coalesce(
        _is_plain_string(text) | _checksum_matches(parse_with_checksum(text), text),
        lit(False),
    )


def decode_json_string(json: Column) -> Column:
    """Return the unescaped value if the valid JSON text is a string, otherwise null."""
    return when(_is_plain_string(json), _strip_delimiters(json)).when(
        json.rlike(r'\A\s*"'), try_parse_json(json).cast("string")
    )


def extract_between_quotes(plain_json: Column, quote_index: int) -> Column:
    """Extract the text between the double quote at `quote_index` (1-based) and the next, in JSON without escapes."""
    return substring_index(substring_index(plain_json, '"', quote_index + 1), '"', -1)


def get_field(document: Column, name: str) -> Column:
    """Return a top-level field as a variant. A missing field is SQL null; a JSON null is not."""
    return try_variant_get(document, f'$["{name}"]', "variant")


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_name = schema_of_variant(value)
    return (
        when(type_name == "STRING", "string")
        .when(type_name.rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(type_name.startswith("OBJECT"), "object")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
    )


def is_object(json: Column) -> Column:
    """Check whether a valid JSON text is an object."""
    return json.rlike(r"\A\s*\{")


def field_as_string(document: Column, json: Column, name: str) -> Column:
    """Coerce a field to a string: the value of a string, the JSON text of other scalars, '' for an object or array.

    `document` is the variant parsed from `json`. A number with a fraction or an exponent is formatted as the
    nearest double, so 1e3 becomes '1000.0'. An integer keeps all its digits.
    """
    value = get_field(document, name)
    type_name = schema_of_variant(value)
    raw_text = _raw_field_text(json, name)
    return (
        when(type_name == "STRING", value.cast("string"))
        .when(type_name.rlike(r"\A(?:OBJECT|ARRAY)"), "")
        .when(raw_text.rlike("[0-9][.eE]"), raw_text.try_cast("double").cast("string"))
        .otherwise(coalesce(raw_text, lit("null")))
    )


def field_as_bigint(document: Column, json: Column, name: str) -> Column:
    """Coerce a field to a bigint: truncate numbers, parse digit strings, and map true to 1 and anything else to 0."""
    value = get_field(document, name)
    # The parser rounds numbers with an exponent or too many digits to a double, so read those from the raw text.
    is_rounded = (schema_of_variant(value) == "DOUBLE") & F.abs(
        value.try_cast("double")
    ).between(1, 1e19)
    exact = regexp_replace(
        _raw_field_text(json, name), _EXCESS_DIGIT_PATTERN, "$10"
    ).try_cast("decimal(38, 19)")
    return coalesce(
        when(is_rounded, exact.try_cast("bigint")).otherwise(value.try_cast("bigint")),
        lit(0),
    )


def strict_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def strict_bigint(value: Column) -> Column:
    """Return the value of a JSON number that has no fraction or exponent and fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def encode_json_string(text: Column) -> Column:
    """Encode `text` as a JSON string, escaping only quotes, backslashes and control characters."""
    needs_escapes = text.rlike(r'["\\\x00-\x1f]')
    return when(needs_escapes, _strip_delimiters(to_json(array(text)))).otherwise(
        concat(lit('"'), text, lit('"'))
    )


def encode_json_object(fields: dict[str, Column]) -> Column:
    """Build a JSON object without whitespace. Values must be integers or already JSON-encoded."""
    parts = []
    for name, value in fields.items():
        parts += [lit(("," if parts else "{") + f'"{name}":'), value.cast("string")]
    return concat(*parts, lit("}"))


def _raw_field_text(json: Column, name: str) -> Column:
    """Return a scalar field as written, by quoting a numeric value and reparsing. Handles escaped field names."""
    name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    quoted = regexp_replace(
        json, rf'("{name_pattern}"\s*:\s*)(-?[0-9][-+.eE0-9]*)', '$1"$2"'
    )
    return get_field(try_parse_json(quoted), name).cast("string")


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _checksum_matches(envelope: Column, text: Column) -> Column:
    return try_variant_get(envelope, "$[1]", "string") == _checksum(text)


def _is_plain_string(text: Column) -> Column:
    return text.rlike(rf"\A{PLAIN_STRING_PATTERN}\z")


def _strip_delimiters(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)
