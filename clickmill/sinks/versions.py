"""Versioned tables with atomic commits, for state that a failed write must not corrupt."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.sinks.tables import ParquetTable
from clickmill.storage import ScratchFolder, exists, list_names


class _CommitMarker(NamedTuple):
    """Commit metadata encoded in a marker file name. If a version is committed twice, the later commit wins."""

    sequence: int
    number: int
    mark: int | None
    folder: str

    @classmethod
    def parse(cls, name: str) -> _CommitMarker:
        sequence, version, mark, folder = name.split("_")
        return cls(int(sequence), int(version), int(mark) if mark else None, folder)

    @property
    def prefix(self) -> str:
        return (
            f"{self.sequence}_{self.number}_{'' if self.mark is None else self.mark}_"
        )


class VersionedTable:
    """A single-writer table stored as versioned Parquet directories under `path`.

    Each write goes to a new directory that becomes visible once its commit marker exists, so readers never
    see a partial write. An instance sees the versions that existed when it was created, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema
        commits = sorted(
            _CommitMarker.parse(name) for name in list_names(spark, f"{path}/_commits")
        )
        self._commits = {commit.number: commit for commit in commits}
        self._own: dict[int, ScratchFolder] = {}
        self._sequence = count(commits[-1].sequence + 1 if commits else 0)

    @property
    def numbers(self) -> list[int]:
        return sorted(self._commits)

    @property
    def marks(self) -> dict[int, int]:
        """The `mark` aggregate of each version that has one, keyed by version number."""
        return {
            version: commit.mark
            for version, commit in self._commits.items()
            if commit.mark is not None
        }

    def write(
        self, df: DataFrame, version: int | None = None, mark: Column | None = None
    ) -> DataFrame:
        """Commit `df` as `version` (by default the next one) and return the rows read back from storage.

        `mark` is a bigint aggregate saved in the commit marker, so it can be looked up without scanning the data.
        """
        version = max(self._commits, default=-1) + 1 if version is None else version
        folder = ScratchFolder(self._spark, self._path, f"v{version}")
        table = ParquetTable(self._spark, folder.path, self._schema)
        table.append(df)
        stored_df = table.read()
        mark_value = None if mark is None else stored_df.agg(mark).first()[0]
        commit = _CommitMarker(next(self._sequence), version, mark_value, folder.name)
        folder.mark(f"{self._path}/_commits", commit.prefix)
        self._commits[version], self._own[version] = commit, folder
        return stored_df

    def discard_before(self, version: int) -> None:
        """Delete the versions below `version` that this instance wrote. Versions from earlier runs are retained."""
        for expired_version in sorted(
            own_version for own_version in self._own if own_version < version
        ):
            del self._commits[expired_version]
            self._own.pop(expired_version).remove()

    def left_behind(self, before: int) -> list[str]:
        """List the directories of versions below `before` written by earlier runs. Only their owner may delete them."""
        stale_versions = (
            version
            for version in self.numbers
            if version < before and version not in self._own
        )
        paths = (
            f"{self._path}/{self._commits[version].folder}"
            for version in stale_versions
        )
        return [path for path in paths if exists(self._spark, path)]

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Return the union of the given versions."""
        if not versions:
            return ParquetTable(self._spark, self._path, self._schema).no_rows()
        paths = (
            f"{self._path}/{self._commits[version].folder}" for version in versions
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below `before`. The result is empty if there is none."""
        return self.read(
            [version for version in self.numbers if before is None or version < before][
                -1:
            ]
        )


class UpsertTable:
    """A merge-on-read table with one row per key, updated from micro-batches.

    `merge_fn` reduces rows in the table's schema to one per key, regardless of their order or grouping.
    A batch normally writes only a delta, which `read` merges in, so its cost does not depend on the
    table size. After `max_pending` deltas, the next batch compacts the table into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_pending: int = 30,
    ):
        self._path = path
        self._merged = VersionedTable(spark, f"{path}/merged", schema)
        self._changes = VersionedTable(spark, f"{path}/changes", schema)
        self._merge = merge_fn
        self._max_pending = max_pending

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge `changes_df` into the table. Retrying the same batch is a no-op."""
        pending_versions = self._pending()
        latest_batch_id = max(self._merged.numbers + pending_versions, default=-1)
        if batch_id < latest_batch_id:
            raise ValueError(
                f"{self._path} is at batch {latest_batch_id}, not {batch_id}: was the checkpoint reset?"
            )
        if batch_id == latest_batch_id:
            return
        if self._merged.numbers and len(pending_versions) < self._max_pending:
            self._changes.write(self._merge(changes_df), batch_id)
        else:
            previous_version = max(self._merged.numbers, default=-1)
            self._merged.write(
                self._merge(changes_df.unionByName(self._stored(pending_versions))),
                batch_id,
            )
            # Retain the previous snapshot and its deltas for in-flight readers.
            self._merged.discard_before(previous_version)
            self._changes.discard_before(previous_version)

    def read(self) -> DataFrame:
        pending_versions = self._pending()
        is_compacted = self._merged.numbers and not pending_versions
        return (
            self._merged.latest()
            if is_compacted
            else self._merge(self._stored(pending_versions))
        )

    def _pending(self) -> list[int]:
        snapshot_version = max(self._merged.numbers, default=-1)
        return [
            version for version in self._changes.numbers if version > snapshot_version
        ]

    def _stored(self, pending_versions: list[int]) -> DataFrame:
        return self._merged.latest().unionByName(self._changes.read(pending_versions))


def list_superseded_folders(spark: SparkSession, upsert_path: str) -> list[str]:
    """List the `UpsertTable` directories that no job or reader still needs. Empty if the path has no such table."""
    snapshots, deltas = (
        VersionedTable(spark, f"{upsert_path}/{subdir}", StructType())
        for subdir in ("merged", "changes")
    )
    min_retained_version = min(snapshots.numbers[-2:], default=0)
    return snapshots.left_behind(min_retained_version) + deltas.left_behind(
        min_retained_version
    )
