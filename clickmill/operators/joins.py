"""Join helpers that broadcast a typically small table only after measuring its size."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from clickmill.storage import checkpoint_frame, checkpoint_with_metrics, new_work_folder

BROADCAST_LIMIT_KEY = "spark.clickmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16
_BYTES_PER_INT = 4
_TARGET_FOLDER_BYTES = 64 * 1024 * 1024
_MAX_PUSHDOWN_HASHES = 20_000
_BLOOM_FILTER_WRITE_OPTIONS = {
    "parquet.block.size": str(512 * 1024),
    "parquet.bloom.filter.enabled#hash": "true",
    "parquet.bloom.filter.expected.ndv#hash": "50000",
}


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame checkpointed to shared storage, with its measured row count and size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= get_broadcast_limit(self.frame.sparkSession)

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame hinted for a batch join: broadcast if small, else sort-merge with AQE handling skew."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def narrowed(self, df: DataFrame) -> MaterializedTable:
        """Wrap a subset of this table's rows and columns, reusing its statistics as upper bounds."""
        return MaterializedTable(df, self.rows, self.size_bytes)

    def summarised(self, df: DataFrame) -> MaterializedTable:
        """Like `narrowed`, but for an aggregate of this table that will be joined on its grouping key.

        Spark would run the aggregation and the join in one stage, where AQE cannot split a skewed key.
        An aggregate that is too large to broadcast is therefore checkpointed first.
        """
        return self.narrowed(df if self.is_small else checkpoint_frame(df))


def materialize_table(df: DataFrame) -> MaterializedTable:
    """Checkpoint a DataFrame of scalars and int arrays, collecting its row count and size in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(
        df, rows=count("*"), size=estimate_size_bytes(df)
    )
    return MaterializedTable(checkpointed, metrics["rows"], metrics["size"])


def estimate_size_bytes(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate bounding the uncompressed size of scalar and int array rows, optionally filtered by `condition`."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = [coalesce(octet_length(name), lit(0)) for name in variable_width_cols]
    array_cols = [name for name, dtype in df.dtypes if dtype == "array<int>"]
    lengths += [
        coalesce(array_size(name) * _BYTES_PER_INT + _BYTES_PER_FIELD, lit(0))
        for name in array_cols
    ]
    row_bytes = sum(lengths, lit(_BYTES_PER_FIELD * len(df.columns)))
    return coalesce(
        F.sum(row_bytes if condition is None else when(condition, row_bytes)), lit(0)
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


class MembershipIndex:
    """A static single-column value set for repeated lookups from small DataFrames, such as micro-batches.

    A set too large to broadcast is stored partitioned and sorted by hash, in small row groups with Bloom
    filters. The hashes of a small input are pushed down to the scan, which skips non-matching data.
    """

    def __init__(self, values: DataFrame):
        (self._name,) = values.columns
        self._values = materialize_table(values.distinct())
        self._folders = self._values.size_bytes // _TARGET_FOLDER_BYTES + 1
        self._stored = None if self._values.is_small else self._store()

    def without_matches(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value is not in the set. The set is not shuffled as long as `df` is small."""
        if self._stored is None:
            return df.join(self._values.joinable, self._name, "left_anti")
        materialized = materialize_table(df)
        index_df = self._stored
        if materialized.rows <= _MAX_PUSHDOWN_HASHES:
            hashes = [
                value_hash
                for (value_hash,) in materialized.frame.select(
                    xxhash64(self._name)
                ).collect()
            ]
            folders = {value_hash % self._folders for value_hash in hashes}
            index_df = index_df.filter(
                _is_in("folder", folders) & _is_in("hash", hashes)
            )
        matches = index_df.select(self._name).join(
            materialized.joinable, self._name, "left_semi"
        )
        return materialized.frame.join(
            materialized.narrowed(matches).joinable, self._name, "left_anti"
        )

    def _store(self) -> DataFrame:
        spark = self._values.frame.sparkSession
        hashed = self._values.frame.withColumn("hash", xxhash64(self._name))
        hashed = hashed.withColumn("folder", pmod("hash", lit(self._folders)))
        writer = (
            hashed.repartition("folder")
            .sortWithinPartitions("folder", "hash")
            .write.options(**_BLOOM_FILTER_WRITE_OPTIONS)
        )
        writer.partitionBy("folder").parquet(
            path := new_work_folder(spark, "known_values")
        )
        return spark.read.schema(hashed.schema).parquet(path)


def _is_in(col_name: str, values: Collection[int]) -> Column:
    """Build an IN predicate as a single SQL expression, since `isin` makes one JVM call per value."""
    return (
        expr(f"{col_name} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else lit(False)
    )
