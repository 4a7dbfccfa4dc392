"""Crash-safe partition overwrites for data derived from the table being overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmill.sinks.tables import ParquetTable
from clickmill.sinks.versions import VersionedTable
from clickmill.storage import list_names, touch


class PartitionRedoLog:
    """A redo log for a partitioned table.

    Spark overwrites a partition by deleting it and then moving the new one in, so a crash between the
    two steps would lose data. Each revision is therefore logged in full before the table is modified,
    and the log entry is deleted once it has been applied.
    """

    def __init__(self, table: ParquetTable):
        self._table = table
        self._log = VersionedTable(
            table.spark, f"{table.path}/_revisions", table.schema
        )
        self._receipts = f"{table.path}/_revisions/_applied"

    @property
    def newest(self) -> int:
        """The latest fully applied revision number, or -1 if there is none."""
        return max(map(int, list_names(self._table.spark, self._receipts)), default=-1)

    def apply(self, df: DataFrame, revision: int | None = None) -> None:
        """Overwrite the partitions present in `df`, which may be derived from the table itself."""
        revision = self.newest + 1 if revision is None else revision
        self._log.write(df, revision)
        self.recover()
        self._log.discard_before(revision + 1)

    def recover(self) -> None:
        """Reapply an interrupted revision. Call this before reading the table to compute a new one."""
        for revision in self._log.numbers[-1:]:
            if revision > self.newest:
                self._table.replace_partitions(self._log.read([revision]))
                touch(self._table.spark, f"{self._receipts}/{revision}")
