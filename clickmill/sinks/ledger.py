"""Exactly-once loading from an at-least-once source."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickmill.operators.offsets import deduplicate_by_offset
from clickmill.sinks.tables import ParquetTable

# Maps a source partition to an inclusive (first, last) offset range.
PositionRanges = dict[tuple, tuple[int, int]]

_MAX_POSITION = 2**63 - 1


class Deduplicator:
    """Filters out rows that already exist in the target tables, regardless of when they were loaded.

    The tables are the source of truth, so there is no separate state that grows with the input or
    becomes inconsistent after a failure. The last column of `key` is a position, such as an offset;
    the preceding columns identify the source partition. A row above its partition's high-water mark
    is guaranteed to be new, so the tables are not scanned while offsets keep increasing. After a
    rewind, only the key columns for the replayed offset range are read.
    """

    def __init__(self, key: Sequence[str], tables: Sequence[ParquetTable]):
        self._key = list(key)
        self._tables = tables
        self._highest: dict[tuple, int] = {}

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row for each key in `df` that is in none of the tables. The caller must append them.

        `df` is evaluated several times, so decode after this step.
        """
        is_first_load = not any(table.exists() for table in self._tables)
        replayed_ranges = {} if is_first_load else self._advance(self._spans(df))
        return deduplicate_by_offset(
            df,
            self._key,
            self._stored_keys(replayed_ranges) if replayed_ranges else None,
        )

    def _advance(self, ranges: PositionRanges) -> PositionRanges:
        """Advance the high-water marks to cover `ranges`, and return the subranges that may already be loaded."""
        untracked_ranges = {
            partition: (first, _MAX_POSITION)
            for partition, (first, _) in ranges.items()
            if partition not in self._highest
        }
        if untracked_ranges:
            stored_ranges = self._spans(self._stored_keys(untracked_ranges))
            self._highest |= {
                partition: first - 1
                for partition, (first, _) in untracked_ranges.items()
            }
            self._highest |= {
                partition: last for partition, (_, last) in stored_ranges.items()
            }
        replayed_ranges = {}
        for partition, (first, last) in ranges.items():
            high_water_mark = self._highest[partition]
            if first <= high_water_mark:
                replayed_ranges[partition] = first, min(last, high_water_mark)
            self._highest[partition] = max(last, high_water_mark)
        return replayed_ranges

    def _spans(self, df: DataFrame) -> PositionRanges:
        *partition_cols, offset_col = self._key
        ranges = df.groupBy(*partition_cols).agg(
            F.min(offset_col).alias("first"), F.max(offset_col)
        )
        return {
            row[:-2]: row[-2:] for row in ranges.filter("first IS NOT NULL").collect()
        }

    def _stored_keys(self, ranges: PositionRanges) -> DataFrame:
        """Return the stored keys within `ranges`, using predicate pushdown to skip all other row groups."""
        *partition_cols, offset_col = self._key
        range_filters = []
        for partition, bounds in ranges.items():
            partition_filters = (
                col(name) == value
                for name, value in zip(partition_cols, partition, strict=True)
            )
            range_filters.append(
                reduce(and_, partition_filters, col(offset_col).between(*bounds))
            )
        keys = reduce(
            DataFrame.union, (table.read().select(*self._key) for table in self._tables)
        )
        return keys.filter(_any_of(range_filters))


def append_new_rows(table: ParquetTable, df: DataFrame, key: Sequence[str]) -> None:
    """Deduplicate `df` by `key` and append the rows that are not already in `table`."""
    table.append(Deduplicator(key, [table]).unseen(df))


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a linear chain over many partitions would overflow the stack."""
    return (
        conditions[0]
        if len(conditions) == 1
        else _any_of(conditions[::2]) | _any_of(conditions[1::2])
    )
