"""URL parsing helpers. None of them decodes percent escapes or normalizes Unicode."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
    substring_index,
    translate,
    trim,
)


def url_path(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def url_host(url: Column) -> Column:
    """Extract the lowercase host, without `www.`, from an absolute HTTP(S) URL. Other URLs yield null."""
    host = regexp_extract(url, r"(?i)\Ahttps?://(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)", 1)
    return nullif(lower(host), lit(""))


def path_segments(path: Column) -> Column:
    """Split a path on slashes, dropping empty segments."""
    return array_remove(split(path, "/"), "")


def join_path_segments(segments: Column) -> Column:
    """Join segments into a path with a single leading slash."""
    return concat(lit("/"), array_join(segments, "/"))


def normalize_page_url(url: Column) -> Column:
    """Canonicalize a URL: lowercase ASCII letters and strip the query, fragment, outer spaces and extra slashes."""
    lowercased = translate(
        trim(url_path(url)), string.ascii_uppercase, string.ascii_lowercase
    )
    return join_path_segments(path_segments(lowercased))
