"""Plain Parquet tables with an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickmill.storage import cached, exists


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory that any Spark job can read. It reads as empty until the first write."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self._fields.names

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.no_rows()
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        )

    def stream(self) -> DataFrame:
        """Stream the rows committed by a started `stream_writer`, from the beginning and in whole batches."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, which Spark optimises out of joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._fields
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def append(self, df: DataFrame) -> None:
        self._arranged(df).write.mode("append").partitionBy(*self.partition_by).parquet(
            self.path
        )

    def replace_partitions(self, df: DataFrame, arrange: bool = True) -> None:
        """Overwrite the partitions present in `df` and leave all others unchanged.

        Pass `arrange=False` to skip the rebalance shuffle when all rows belong to one partition.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        self._replace(self._arranged(df) if arrange else self._conformed(df))

    def put_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch to its own partition, which is overwritten if the batch is replayed.

        Returns the rows read back from storage, so downstream use does not recompute them.
        """
        self._replace(
            self._arranged(df).withColumn("batch_no", lit(batch_id)), "batch_no"
        )
        return replace(self, path=f"{self.path}/batch_no={batch_id}").read()

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream with exactly-once semantics."""
        writer = (
            self._conformed(df).writeStream.format("parquet").option("path", self.path)
        )
        return writer.partitionBy(*self.partition_by)

    @cached_property
    def _fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self._fields
            )
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        conformed_df = self._conformed(df)
        return (
            conformed_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else conformed_df
        )

    def _replace(self, df: DataFrame, *outer_partition_cols: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*outer_partition_cols, *self.partition_by).parquet(self.path)


def route_to_tables(
    tables: Mapping[str, ParquetTable], df: DataFrame, route_key: Column
) -> None:
    """Append each row to the table named by its `route_key`, if any, computing `df` only once.

    While cached between writes, each row holds values only for the columns of its target table.
    """
    tables_by_column: dict[str, list[str]] = {}
    for name, table in tables.items():
        for column in table.columns:
            tables_by_column.setdefault(column, []).append(name)
    tagged_df = df.withColumn("_kind", route_key)
    masked_cols = (
        when(col("_kind").isin(names), col(column)).alias(column)
        for column, names in tables_by_column.items()
    )
    with cached(tagged_df.select("_kind", *masked_cols)) as cached_df:
        for name, table in tables.items():
            table.append(cached_df.filter(col("_kind") == name))
