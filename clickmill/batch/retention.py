"""Tiered click retention: raw rows for recent days, per-URL rollups for older days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from clickmill.functions.periods import utc_day
from clickmill.sinks.revisions import PartitionRedoLog
from clickmill.sinks.tables import ParquetTable
from clickmill.sources.schemas import TABLE_SCHEMAS

RAW_RETENTION_DAYS = 28


class ClickStore:
    """A table partitioned by day, whose `tier` is 'raw' for single clicks and 'rolled' for aggregated rows.

    Summing `clicks` is correct across both tiers, so readers do not need to know the retention cutoff.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"click_day date, tier string, clicks bigint, {TABLE_SCHEMAS['click_history']}"
        self.table = ParquetTable(spark, path, schema, ("click_day",))

    def put_days(self, history: DataFrame) -> None:
        """Write complete days of raw clicks, overwriting the existing partitions for those days."""
        PartitionRedoLog(self.table).recover()
        raw_clicks = history.withColumns(
            {"click_day": utc_day("event_time"), "tier": lit("raw"), "clicks": lit(1)}
        )
        self.table.replace_partitions(raw_clicks)

    def roll_up(self, raw_days: int = RAW_RETENTION_DAYS) -> None:
        """Replace raw rows with per-URL counts for all but the latest `raw_days` calendar days.

        The counts are persisted before any raw rows are deleted, and an interrupted run is recovered first.
        """
        redo_log = PartitionRedoLog(self.table)
        redo_log.recover()
        stored_df = self.table.read()
        days = (
            stored_df.groupBy("click_day").agg(bool_or(col("tier") == "raw")).collect()
        )
        latest_day = max((day for day, _ in days), default=None)
        if expired_days := [
            day
            for day, is_raw in days
            if is_raw and (latest_day - day).days >= raw_days
        ]:
            grouped = stored_df.filter(col("click_day").isin(expired_days)).groupBy(
                "click_day", "url"
            )
            rollup_cols = {
                "tier": lit("rolled"),
                "event_time": lit(None),
                "click_time": lit(None),
            }
            redo_log.apply(
                grouped.agg(F.sum("clicks").alias("clicks")).withColumns(rollup_cols)
            )

    def inventory(self) -> DataFrame:
        """Return the number of `stored_rows` and total `clicks` per day and tier."""
        grouped = self.table.read().groupBy("click_day", "tier")
        return grouped.agg(
            count("*").alias("stored_rows"), F.sum("clicks").alias("clicks")
        )
