"""SCD Type 2 table of the periods during which each URL was on the lookup list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from clickmill.operators.editions import (
    build_validity_periods,
    merge_edition_into_periods,
)
from clickmill.sinks.versions import VersionedTable


class ListingPeriods:
    """URL validity periods, versioned by the publication time of the latest merged snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionedTable(
            spark, path, "url string, valid_from timestamp, valid_to timestamp"
        )

    def merge(self, lines: DataFrame) -> None:
        """Merge the snapshots in `lines` that are newer than the latest version and ignore the rest.

        The initial load processes all snapshots at once; later snapshots are merged one at a time.
        """
        snapshot_times = get_snapshot_times(lines)
        if snapshot_times and not self._versions.numbers:
            self._versions.write(build_validity_periods(lines), snapshot_times[-1])
        for snapshot_time in snapshot_times:
            if snapshot_time > self._versions.numbers[-1]:
                self._versions.write(
                    merge_edition_into_periods(self.read(), lines, snapshot_time),
                    snapshot_time,
                )

    def read(self) -> DataFrame:
        return self._versions.latest()


def get_snapshot_times(lines: DataFrame) -> list[int]:
    """Return the sorted publication times of the snapshots, in epoch microseconds."""
    return sorted(
        micros
        for (micros,) in lines.select(unix_micros("published_at")).distinct().collect()
    )
