"""Raw record archive: plain Parquet files partitioned by UTC ingestion day and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill.functions.periods import hour_of_day, utc_day
from clickmill.session import archive_defaults
from clickmill.sinks.tables import ParquetTable
from clickmill.sources.schemas import RECORD_SCHEMA
from clickmill.storage import ScratchFolder, exists, find_files, move

HOUR_COLUMNS = ("received_day", "received_hour")


def archive_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(
        spark,
        path,
        f"{RECORD_SCHEMA}, received_day date, received_hour int",
        HOUR_COLUMNS,
    )


class ArchiveWriter:
    """Appends numbered batches exactly once. Spark's file sink does too, but its metadata log prevents compaction."""

    def __init__(self, archive: ParquetTable):
        self._archive = archive
        self._last_batch: ScratchFolder | None = None

    def add(
        self, records: DataFrame, batch_id: int, file_by: Column | None = None
    ) -> None:
        """Stage the batch, then move its files into the archive. Each file contains a single `file_by` value."""
        spark = self._archive.spark
        path = self._archive.path
        batch_path = f"{path}/_batches/{batch_id}"
        if not exists(spark, batch_path):
            staging_dir = ScratchFolder(spark, f"{path}/_batches", "incoming")
            partition_cols = dict(
                zip(HOUR_COLUMNS, (utc_day("received_at"), hour_of_day("received_at")))
            )
            with_partition_cols = records.withColumns(
                {**partition_cols, "file_by": lit(0) if file_by is None else file_by}
            )
            with archive_defaults(records.sparkSession):
                with_partition_cols.write.partitionBy(*HOUR_COLUMNS, "file_by").parquet(
                    staging_dir.path
                )
            staging_dir.publish(batch_path)
            if self._last_batch:
                self._last_batch.remove()
            self._last_batch = staging_dir
        for file_path in find_files(spark, f"{batch_path}/*/*/*/*.parquet"):
            *_, day_dir, hour_dir, file_by_dir, file_name = file_path.split("/")
            move(
                spark,
                file_path,
                f"{path}/{day_dir}/{hour_dir}/{batch_id}-{file_by_dir.removeprefix('file_by=')}-{file_name}",
            )
