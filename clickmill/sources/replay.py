"""Replay a recorded topic in stages to test how a job behaves across restarts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from clickmill.functions.periods import timestamp_literal
from clickmill.operators.joins import materialize_table
from clickmill.sources.tables import read_table, stream_table

# The start and end of an interval, as fractions of the recording's time range.
ReplayInterval = tuple[Fraction, Fraction]


def split_equal_intervals(num_intervals: int) -> list[ReplayInterval]:
    return [
        (Fraction(i, num_intervals), Fraction(i + 1, num_intervals))
        for i in range(num_intervals)
    ]


def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    intervals: Sequence[ReplayInterval],
    time_col: str = "received_at",
) -> Iterator[DataFrame]:
    """Yield one stream per job run. Restarting the job on the next stream delivers the next interval.

    Intervals are end-exclusive, except at the end of the recording. No data is copied: each interval
    is a separate source over the recorded table, with its filter pushed down to the scan, and it
    exposes no files until its run.
    """
    bounds_df = read_table(spark, data_dir, name).agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    )
    min_micros, max_micros = (micros or 0 for micros in bounds_df.first())

    def in_interval(start: Fraction, end: Fraction) -> Column:
        start_micros, end_micros = (
            min_micros + ceil((max_micros - min_micros) * fraction)
            for fraction in (start, end)
        )
        return col(time_col).between(
            timestamp_literal(start_micros),
            timestamp_literal(max_micros if end == 1 else end_micros - 1),
        )

    for run_index in range(len(intervals)):
        sources = (
            stream_table(
                spark, data_dir, name, withheld=interval_index > run_index
            ).filter(in_interval(*interval))
            for interval_index, interval in enumerate(intervals)
        )
        yield reduce(DataFrame.union, sources)


class LogReplayBatches:
    """Splits recorded logs that have no arrival times into batches at equal intervals of `record_ts`.

    Records arrive in offset order, so each batch is an offset range in every topic partition.
    """

    def __init__(self, records: DataFrame, num_batches: int):
        bounds_df = records.agg(
            unix_micros(F.min("record_ts")), unix_micros(F.max("record_ts"))
        )
        min_micros, max_micros = (micros or 0 for micros in bounds_df.first())
        cutoffs = {
            batch_no: timestamp_literal(
                min_micros
                + ceil((max_micros - min_micros) * Fraction(batch_no, num_batches))
            )
            for batch_no in range(1, num_batches)
        }
        end_offset_cols = (
            F.min(when(col("record_ts") >= cutoff, col("record_offset"))).alias(
                f"end_{batch_no}"
            )
            for batch_no, cutoff in cutoffs.items()
        )
        self._parts = num_batches
        self._ends = materialize_table(
            records.groupBy("topic", "partition_no").agg(*end_offset_cols)
        )

    def through(self, records: DataFrame, batch_no: int) -> DataFrame:
        """Filter static or streaming `records` to those that arrive up to and including `batch_no` (1-based)."""
        if batch_no == self._parts:
            return records
        joined_df = records.join(self._ends.joinable, ["topic", "partition_no"])
        return joined_df.filter(
            f"end_{batch_no} IS NULL OR record_offset < end_{batch_no}"
        ).select(*records.columns)
