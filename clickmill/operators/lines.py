"""Parse raw text lines from regional app stdout and the URL list's CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    replace,
    substr,
    substring,
    substring_index,
    when,
)

from clickmill.operators.payloads import with_pushdown_barrier

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)"
_CLICK_MARKER = " click "


def parse_stdout_lines(lines: DataFrame) -> DataFrame:
    """Add `status`, plus `event_time` and `url` for click lines.

    A 'click' line looks like `2025-03-29T11:15:53.452+01:00 click /some/url`. A line is 'damaged' if its
    second token is `click` but it lacks a URL, a UTC offset or a valid date. All other lines are 'other'.
    """
    text = col("line_text")
    event_time = col("event_time")
    timestamp_str = substring_index(text, " ", 1)
    matches_click_format = text.rlike(rf"(?s)\A{_TIMESTAMP_PATTERN}{_CLICK_MARKER}.")
    parsed = with_pushdown_barrier(
        lines,
        event_time=when(matches_click_format, timestamp_str.try_cast("timestamp")),
    )
    status = (
        when(event_time.isNotNull(), "click")
        .when(text.rlike(r"\A[^ ]*+ click(?: |\z)"), "damaged")
        .otherwise("other")
    )
    url = when(
        event_time.isNotNull(),
        substr(text, length(timestamp_str) + len(_CLICK_MARKER) + 1),
    )
    return parsed.withColumns({"status": status, "url": url})


def parse_lookup_lines(lines: DataFrame) -> DataFrame:
    """Add `status` ('entry', 'blank' or 'malformed'), plus `url` for entries.

    An entry is a single CSV field, either unquoted with no commas or quotes, or fully quoted with inner
    quotes doubled. Spark's CSV reader is more permissive, so it cannot be used for this validation.
    """
    text = col("line_text")
    inner = substring(text, 2, length(text) - 2)
    is_quoted = (length(text) >= 2) & text.startswith('"') & text.endswith('"')
    has_only_doubled_quotes = ~replace(inner, lit('""'), lit("")).contains('"')
    field = when(~text.rlike('[,"]'), text).when(
        is_quoted & has_only_doubled_quotes, replace(inner, lit('""'), lit('"'))
    )
    status = (
        when(text.isNull() | (field == ""), "blank")
        .when(field.isNull(), "malformed")
        .otherwise("entry")
    )
    return lines.withColumns({"status": status, "url": nullif(field, lit(""))})
