"""Mergeable per-URL aggregates that a streaming job can update incrementally.

Each `merge_` function takes any number of partial aggregates and returns one row per URL. A single click is
also a partial aggregate, so the same function aggregates new clicks and merges them into the stored state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros

from clickmill.functions.periods import MICROS_PER_SECOND, MINUTE, period_start

HALF_LIFE_SECONDS = 10 * MINUTE

# Weights this many half-lives apart can still be summed as doubles without overflow.
_HALF_LIVES_PER_ERA = 256


def merge_grand_totals(totals: DataFrame) -> DataFrame:
    """Sum `total` and `rejected`. Always returns one row, with zeros if the input is empty."""
    return totals.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("total", "rejected"))
    )


def merge_url_totals(totals: DataFrame) -> DataFrame:
    """Sum `clicks` per URL, keeping the earliest `first_click` and the latest `last_click`."""
    return totals.groupBy("url").agg(
        F.sum("clicks").alias("clicks"),
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
    )


def merge_first_sightings(sightings: DataFrame) -> DataFrame:
    """Keep the earliest `first_received` per URL."""
    return sightings.groupBy("url").agg(F.min("first_received").alias("first_received"))


def merge_latest_counts(changes: DataFrame) -> DataFrame:
    """Keep the latest change per URL, ordered by timestamp, partition and offset.

    A null `latest_count` is a tombstone. It is retained so that an older, late-arriving count
    cannot restore the deleted URL.
    """
    latest_change = F.max(
        struct("updated_at", "partition_no", "record_offset", "latest_count")
    )
    return (
        changes.groupBy("url")
        .agg(latest_change.alias("newest"))
        .select("url", "newest.*")
    )


def merge_decayed_scores(
    scores: DataFrame, half_life: int = HALF_LIFE_SECONDS
) -> DataFrame:
    """Sum `score` per URL, exponentially decaying each from its own `scored_at` to the URL's latest one.

    The latest timestamp is unknown during aggregation, so scores are first summed relative to the start of a
    fixed time bucket (`era`). That leaves only a few rows per URL to rescale to a common timestamp.
    """

    def decay_factor(start: Column | str, end: Column | str) -> Column:
        return F.pow(
            0.5,
            (unix_micros(end) - unix_micros(start)) / (half_life * MICROS_PER_SECOND),
        )

    era_scores = (
        scores.withColumn(
            "era", period_start("scored_at", _HALF_LIVES_PER_ERA * half_life)
        )
        .groupBy("url", "era")
        .agg(
            F.sum(col("score") * decay_factor("scored_at", "era")).alias("score"),
            F.max("scored_at").alias("last"),
        )
        .withColumn("scored_at", F.max("last").over(Window.partitionBy("url")))
    )
    score_at_last_click = col("score") / decay_factor("last", "era")
    return era_scores.groupBy("url", "scored_at").agg(
        F.sum(score_at_last_click * decay_factor("last", "scored_at")).alias("score")
    )
