"""Tests for stdout line parsing, lookup CSV I/O, URLs, headers and time periods. Malformed inputs are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from clickmill.functions.periods import (
    hour_of_day,
    millis_between,
    period_start,
    utc_day,
)
from clickmill.functions.records import get_last_header
from clickmill.functions.urls import normalize_page_url, url_host
from clickmill.operators.lines import parse_lookup_lines, parse_stdout_lines
from clickmill.sources.lookup import load_lookup, read_lookup_csv, write_lookup_csv
from clickmill.sources.schemas import HEADERS_TYPE
from tests.support import timestamp_at, date_at, frame, sort_rows, collect_sorted_rows


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression over a `value` column and return the results in input order."""
    df = frame(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", expression.alias("found"))
        )
    ]


def test_stdout_lines_are_classified_as_click_damaged_or_other(spark):
    cases = [
        ("2025-04-01T01:00:01.500+01:00 click /a", "click", 1.5, "/a"),
        (
            "2025-03-31T23:30:00.000-00:30 click  /a click b ",
            "click",
            0,
            " /a click b ",
        ),
        ("2025-04-01T00:00:00.000Z click /a\nb", "click", 0, "/a\nb"),
        ("2025-04-01T00:00:00.000Z click ", "damaged", None, None),
        ("2025-04-01T00:00:00.000Z click", "damaged", None, None),
        ("2025-04-01T00:00:00.000 click /a", "damaged", None, None),
        ("2025-04-01T00:00:00Z click /a", "damaged", None, None),
        ("2025-02-29T00:00:00.000Z click /a", "damaged", None, None),
        ("2025-04-01T24:00:00.000Z click /a", "damaged", None, None),
        ("2025-04-01T23:59:60.000Z click /a", "damaged", None, None),
        (" click /a", "damaged", None, None),
        ("2025-04-01T00:00:00.000Z Click /a", "other", None, None),
        ("2025-04-01T00:00:00.000Z  click /a", "other", None, None),
        ("2025-04-01T00:00:00.000Z clicked /a", "other", None, None),
        ("", "other", None, None),
        (None, "other", None, None),
    ]
    lines_df = frame(spark, "line_text string", [case[:1] for case in cases])
    assert collect_sorted_rows(
        parse_stdout_lines(lines_df), "line_text", "status", "event_time", "url"
    ) == sort_rows(cases)


def test_lookup_line_is_parsed_as_single_csv_field(spark):
    cases = [
        (" /a\\ ", "entry", " /a\\ "),
        ('"/a,""b"""', "entry", '/a,"b"'),
        ('""""', "entry", '"'),
        ('""', "blank", None),
        ("", "blank", None),
        (None, "blank", None),
        *(
            (text, "malformed", None)
            for text in ['"', '"""', "/a,b", '/a"', '"/a"b"', ' "/a"', '"/a","/b"']
        ),
    ]
    lines_df = frame(spark, "line_text string", [case[:1] for case in cases])
    assert collect_sorted_rows(
        parse_lookup_lines(lines_df), "line_text", "status", "url"
    ) == sort_rows(cases)


def test_lookup_csv_round_trip_preserves_urls(spark, folder):
    urls = [
        "/a",
        "/a",
        " /a ",
        '/"b",c',
        '"',
        "\\",
        '\\"',
        "/line\nbreak",
        "/cr\r\nlf",
        "#x",
        "\N{BOM}/a",
        "/é" * 3000,
    ]
    write_lookup_csv(
        frame(spark, "url_lookup", [(url,) for url in [*urls, "", None]]),
        f"{folder}/list",
    )
    assert collect_sorted_rows(read_lookup_csv(spark, f"{folder}/list")) == sort_rows(
        (url,) for url in urls
    )


def test_read_lookup_csv_assumes_no_header_and_skips_blank_lines(spark, folder):
    Path(folder, "urls.csv").write_text('url\n/url/4\n\n"/url/7"\n  /url/4\n')
    assert collect_sorted_rows(read_lookup_csv(spark, f"{folder}/urls.csv")) == [
        ("  /url/4",),
        ("/url/4",),
        ("/url/7",),
        ("url",),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_lookup_csv_preserves_line_breaks_in_first_entry(spark, folder, ending):
    Path(folder, "urls.csv").write_bytes(f'"/a\r\nb\nc"{ending}/d{ending}'.encode())
    assert collect_sorted_rows(read_lookup_csv(spark, f"{folder}/urls.csv")) == [
        ("/a\r\nb\nc",),
        ("/d",),
    ]


@pytest.mark.parametrize("line", ["/a,second field", '"/a"b"'])
def test_load_lookup_raises_on_malformed_csv(spark, folder, line):
    Path(folder, "urls.csv").write_text(f"/ok\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_lookup(spark, f"{folder}/urls.csv")


def test_normalize_page_url_returns_canonical_path(spark):
    page_by_url = {
        "": "/",
        "?a/b": "/",
        " //A//b/ #c?d": "/a/b",
        "É/%2F\t": "/É/%2f\t",
        "/a /b": "/a /b",
    }
    assert evaluate_expression(
        spark, "string", page_by_url, normalize_page_url(col("value"))
    ) == list(page_by_url.values())


def test_url_host_is_extracted_only_from_absolute_urls(spark):
    host_by_url = {
        "HTTPS://me@WWW.Example.org:8/a@b": "example.org",
        "http://a.b?x": "a.b",
        "https://": None,
        "/a": None,
    }
    assert evaluate_expression(
        spark, "string", host_by_url, url_host(col("value"))
    ) == list(host_by_url.values())


def test_get_last_header_uses_last_matching_key(spark):
    def make_headers(*pairs):
        return [{"hdr_key": name, "hdr_value": value} for name, value in pairs]

    header_lists = [
        make_headers(("site", b"a"), ("site", b"b"), (None, b"c"), ("Site", b"d")),
        make_headers(("site", b"a"), ("site", None)),
        make_headers(("site", b"\xff")),
        make_headers(("other", b"a")),
        [],
        None,
    ]
    assert evaluate_expression(
        spark, HEADERS_TYPE, header_lists, get_last_header(col("value"), "site")
    ) == ["b", None, None, None, None, None]


def test_period_functions_use_utc_and_round_down(spark):
    timestamps = [timestamp_at(-0.000001), timestamp_at(0), timestamp_at(3599.5)]
    assert evaluate_expression(spark, "timestamp", timestamps, utc_day("value")) == [
        date_at(-1),
        date_at(0),
        date_at(0),
    ]
    assert evaluate_expression(
        spark, "timestamp", timestamps, hour_of_day("value")
    ) == [23, 0, 0]
    assert evaluate_expression(
        spark, "timestamp", timestamps, period_start("value", 60)
    ) == [-60, 0, 3540]
    assert evaluate_expression(
        spark, "timestamp", timestamps, millis_between(lit(timestamp_at(0)), "value")
    ) == [-1, 0, 3_599_500]
