"""Exact click counts per URL and day, including late-arriving clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lit, unix_date

from clickmill.functions.periods import utc_day
from clickmill.operators.decode import (
    decode_with_rejects,
    decode_clicks,
    filter_clicks,
    filter_rejected,
)
from clickmill.operators.history import filter_history_clicks
from clickmill.operators.offsets import (
    count_distinct_offsets,
    build_offset_bitmaps,
    subtract_offset_bitmaps,
    bitmap_word_index,
)
from clickmill.sinks.ledger import append_new_rows
from clickmill.sinks.revisions import PartitionRedoLog
from clickmill.sinks.tables import ParquetTable
from clickmill.sinks.versions import VersionedTable
from clickmill.sources.schemas import CLICK_RECORD_KEY, REJECTED_RECORD_SCHEMA
from clickmill.storage import cached

DAILY_COUNTS_SCHEMA = "click_day date, url string, clicks bigint"

# Each log row holds either the new clicks for a day and URL, or the new offsets for a bitmap word.
_MERGE_LOG_SCHEMA = (
    f"{DAILY_COUNTS_SCHEMA}, partition_no bigint, word bigint, bits bigint"
)

_DAY_URL_KEY = ["click_day", "url"]
_OFFSET_BITMAP_KEY = ["partition_no", "word"]


def write_daily_counts(records: DataFrame, folder: str) -> ParquetTable:
    """Count the distinct clicks in `records` by event date and overwrite those partitions.

    `records` must contain all known records for those days. Invalid records are written to the sibling
    `rejected` table. They pass through the aggregation as separate groups, so the input is
    read and decoded only once.
    """
    spark = records.sparkSession
    table = ParquetTable(
        spark, f"{folder}/daily_counts", DAILY_COUNTS_SCHEMA, ("click_day",)
    )
    decoded = _with_click_day(
        decode_with_rejects(records, *CLICK_RECORD_KEY, "event_time")
    )
    with cached(
        count_distinct_offsets(decoded, [*_DAY_URL_KEY, "rejected"], "clicks")
    ) as counts:
        append_new_rows(
            ParquetTable(spark, f"{folder}/rejected", REJECTED_RECORD_SCHEMA),
            filter_rejected(counts),
            CLICK_RECORD_KEY,
        )
        table.replace_partitions(filter_clicks(counts))
    return table


class MergedDailyCounts:
    """Daily counts seeded from the history and upserted incrementally as more clicks arrive.

    `added` is the portion of a row's `clicks` contributed by merges, and `outcome` records their effect:
    'inserted', 'updated' or 'kept'. Each merge goes to a write-ahead log first, in a single write that
    holds both its counts and bitmaps of the source offsets. This ensures that no record is counted twice
    and that an interrupted merge is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = ParquetTable(
            spark,
            f"{folder}/daily_counts",
            f"{DAILY_COUNTS_SCHEMA}, added bigint, outcome string",
            ("click_day",),
        )
        self._log = VersionedTable(spark, f"{folder}/merges", _MERGE_LOG_SCHEMA)

    def start_from(self, history: DataFrame) -> None:
        """Seed the daily counts from `history`, one click per row. Raises rather than overwrite merged counts."""
        if self._log.numbers:
            raise ValueError(f"{self.table.path} already holds merged clicks")
        counts = (
            _with_click_day(filter_history_clicks(history))
            .groupBy(*_DAY_URL_KEY)
            .agg(count("*").alias("clicks"))
        )
        self.table.replace_partitions(
            counts.withColumns({"added": lit(0), "outcome": lit("kept")})
        )

    def merge(self, records: DataFrame) -> None:
        """Add clicks that have not been merged yet, rewriting only the days with new clicks."""
        self._log.write(self._log_entry(records))
        redo_log = PartitionRedoLog(self.table)
        redo_log.recover()
        pending = self._log.read(
            [version for version in self._log.numbers if version > redo_log.newest]
        )
        deltas = pending.filter(col("url").isNotNull())
        if affected_days := [
            day for (day,) in deltas.select(unix_date("click_day")).distinct().collect()
        ]:
            redo_log.apply(
                self._with_gains(deltas, affected_days), self._log.numbers[-1]
            )

    def _log_entry(self, records: DataFrame) -> DataFrame:
        bitmaps = build_offset_bitmaps(
            _with_click_day(decode_clicks(records)), [*_DAY_URL_KEY, "partition_no"]
        )
        if self._log.numbers:
            min_word, max_word = records.agg(
                bitmap_word_index(F.min("record_offset")),
                bitmap_word_index(F.max("record_offset")),
            ).first()
            bitmaps = subtract_offset_bitmaps(
                bitmaps,
                self._log.read(self._log.numbers).filter(
                    col("word").between(min_word, max_word)
                ),
            )
        grouped = bitmaps.groupingSets(
            [_DAY_URL_KEY, _OFFSET_BITMAP_KEY], *_DAY_URL_KEY, *_OFFSET_BITMAP_KEY
        )
        return grouped.agg(
            F.sum(bit_count("bits")).alias("clicks"), bit_or("bits").alias("bits")
        )

    def _with_gains(self, deltas: DataFrame, days: list[int]) -> DataFrame:
        existing_counts = (
            self.table.read().filter(unix_date("click_day").isin(days)).drop("outcome")
        )
        counts = (
            existing_counts.unionByName(
                deltas.selectExpr(*_DAY_URL_KEY, "clicks", "clicks AS added")
            )
            .groupBy(*_DAY_URL_KEY)
            .agg(F.sum("clicks").alias("clicks"), F.sum("added").alias("added"))
        )
        outcome = expr(
            "CASE added WHEN clicks THEN 'inserted' WHEN 0 THEN 'kept' ELSE 'updated' END"
        )
        return counts.withColumn("outcome", outcome)


def _with_click_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("click_day", utc_day("event_time"))
