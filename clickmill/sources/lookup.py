"""The lookup table of URLs to report on, stored as a single-column CSV file with no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.operators.joins import MaterializedTable
from clickmill.operators.lists import materialize_lookup
from clickmill.sources.schemas import TABLE_SCHEMAS

# Embedded quotes are escaped by doubling. Backslashes and spaces are literal characters of the URL.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SAMPLE_LINES = 100


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup entries, including duplicates. An extra field or malformed quoting fails the read."""
    return spark.read.options(
        **_CSV_OPTIONS, lineSep=_detect_line_separator(spark, path)
    ).csv(
        path,
        TABLE_SCHEMAS["url_lookup"],
        mode="FAILFAST",
        multiLine=True,
        unescapedQuoteHandling="RAISE_ERROR",
    )


def write_lookup_csv(lookup_df: DataFrame, path: str) -> None:
    """Write the non-empty URLs in `lookup_df` to a new directory that `read_lookup_csv` can read."""
    lookup_df.filter(col("url") != "").select("url").write.options(**_CSV_OPTIONS).csv(
        path, quoteAll=True
    )


def load_lookup(spark: SparkSession, path: str) -> MaterializedTable:
    """Read the file once and materialize it, so later edits cannot affect a running job."""
    return materialize_lookup(read_lookup_csv(spark, path))


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the first record's line ending. Spark's auto-detection also matches and rewrites quoted line breaks."""
    quote_count = 0
    for (line,) in spark.read.text(path, lineSep="\n").head(_SAMPLE_LINES):
        quote_count += line.count('"')
        if quote_count % 2 == 0:
            return "\r\n" if line.endswith("\r") else "\n"
    return "\n"
