"""Track editions of the URL list. Each `published_at` identifies a full snapshot that replaces the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, max_by, when

from clickmill.functions.periods import timestamp_literal
from clickmill.operators.joins import materialize_table
from clickmill.operators.lines import parse_lookup_lines


def get_edition_intervals(lines: DataFrame) -> DataFrame:
    """Return one row per edition, including those with no entries. `replaced_at` is null for the latest."""
    editions = lines.select("published_at").distinct()
    return editions.withColumn(
        "replaced_at", lead("published_at").over(Window.orderBy("published_at"))
    )


def count_edition_entries(lines: DataFrame) -> DataFrame:
    """Count `entries` per edition and URL."""
    entries = parse_lookup_lines(lines).filter(col("url").isNotNull())
    return entries.groupBy("published_at", "url").agg(count("*").alias("entries"))


def build_validity_periods(lines: DataFrame) -> DataFrame:
    """Return `valid_from` and `valid_to` (null if open) for each run of consecutive editions listing a URL."""
    listings = count_edition_entries(lines).join(
        materialize_table(get_edition_intervals(lines)).joinable, "published_at"
    )
    url_window = Window.partitionBy("url").orderBy("published_at")
    is_period_start = (
        ~lag("replaced_at").over(url_window).eqNullSafe(col("published_at"))
    )
    with_valid_from = listings.withColumn(
        "begun_at", when(is_period_start, col("published_at"))
    ).withColumn("valid_from", F.max("begun_at").over(url_window))
    return with_valid_from.groupBy("url", "valid_from").agg(
        max_by("replaced_at", "published_at").alias("valid_to")
    )


def merge_edition_into_periods(
    periods: DataFrame, lines: DataFrame, published_micros: int
) -> DataFrame:
    """Merge one newer edition into `periods` (SCD Type 2), closing removed URLs' periods and opening added ones."""
    published_at = timestamp_literal(published_micros)
    entry_counts = count_edition_entries(
        lines.filter(col("published_at") == published_at)
    )
    current = periods.filter(col("valid_to").isNull()).join(entry_counts, "url", "full")
    updated = current.select(
        "url",
        coalesce("valid_from", published_at).alias("valid_from"),
        when(col("entries").isNull(), published_at).alias("valid_to"),
    )
    return periods.filter(col("valid_to").isNotNull()).unionByName(updated)
