"""Small-file compaction for the hourly partitions of the streaming archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    timestamp_seconds,
    unix_date,
    xxhash64,
)

from clickmill.functions.periods import DAY, HOUR
from clickmill.functions.records import byte_length
from clickmill.operators.joins import materialize_table
from clickmill.session import archive_defaults
from clickmill.sinks.archive import HOUR_COLUMNS, archive_table
from clickmill.sinks.tables import ParquetTable
from clickmill.sources.schemas import CLICK_RECORD_KEY
from clickmill.storage import ScratchFolder, exists, find_files, make_folder, move

FILE_BYTES = 128 * 1024 * 1024

# A partition counts as compacted if it has at most 1 + stored_bytes / COMPACT_BYTES files.
COMPACT_BYTES = 16 * 1024 * 1024

# Approximate uncompressed bytes sorted per task.
SORT_BYTES = 64 * 1024 * 1024

# Archive subdirectory for replaced files. The archive's owner is responsible for expiring them.
RETIRED = "_retired"

_STAGED = "_compacted"
_HOUR_FOLDER = "received_day=([^/]+)/received_hour=([^/]+)/[^/]+$"
_FOOTER_BYTES = 4096
_RUN_BITS = 16
_ORDER = (*HOUR_COLUMNS, *CLICK_RECORD_KEY)

# Approximate uncompressed size of a row in bytes, excluding its payload columns.
_ROW_BYTES = 200
_PAYLOAD = ("record_key", "record_value", "headers")


def list_hourly_partitions(archive: ParquetTable) -> DataFrame:
    """Return the partition columns, `hour_start`, `files` and `stored_bytes` for each hour that has files.

    Uses the file listing only; no files are opened.
    """
    make_folder(archive.spark, archive.path)
    # Parse the hour from the path, since partition discovery finds no columns in an empty archive.
    day, hour = (regexp_extract("path", _HOUR_FOLDER, group) for group in (1, 2))
    file_listing = archive.spark.read.format("binaryFile").load(archive.path)
    files = file_listing.select(
        day.try_cast("date"), hour.try_cast("int"), "length"
    ).toDF(*HOUR_COLUMNS, "file_size")
    partitions = files.groupBy(*HOUR_COLUMNS).agg(
        count("*").alias("files"), F.sum("file_size").alias("stored_bytes")
    )
    epoch_seconds = (
        unix_date("received_day").cast("bigint") * DAY + col("received_hour") * HOUR
    )
    return partitions.withColumn("hour_start", timestamp_seconds(epoch_seconds))


def compact_archive(archive: ParquetTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each uncompacted hourly partition, except the latest, into files of about `file_bytes`.

    New files are staged and verified against the old ones before being swapped in. A swap interrupted in an
    earlier run is completed first. Rows are preserved as is, including duplicates. A stream that is
    replaying the archive concurrently would treat the new files as new records.

    No task buffers a whole uncompressed file: offset ranges are sorted separately and streamed to the file's writer.

    Returns the pre-compaction `list_hourly_partitions` result, with `is_over` true for all but the latest hour.
    """
    _swap_in_verified_partitions(archive)
    is_closed = (
        col("hour_start") < F.max("hour_start").over(Window.partitionBy())
    ).alias("is_over")
    partitions = materialize_table(
        list_hourly_partitions(archive).select("*", is_closed)
    )
    partition_name = concat_ws("/", *HOUR_COLUMNS)
    to_compact = partitions.frame.filter(
        col("is_over") & (col("files") > 1 + col("stored_bytes") / COMPACT_BYTES)
    )
    target_file_count = greatest(
        ceil((col("stored_bytes") - col("files") * _FOOTER_BYTES) / file_bytes), lit(1)
    )
    if not (
        file_counts := dict(
            to_compact.select(partition_name, target_file_count).collect()
        )
    ):
        return partitions.frame
    source_df = archive.read().filter(partition_name.isin(list(file_counts)))
    source_checksums = _hourly_checksums(source_df)
    first_file_no = (
        F.sum(target_file_count).over(Window.orderBy("hour_start")) - target_file_count
    )
    layout = partitions.narrowed(
        to_compact.select(
            *HOUR_COLUMNS,
            target_file_count.alias("wanted"),
            first_file_no.alias("first_file"),
        )
    )
    # Keep contiguous offset ranges together and sorted for better compression and data skipping.
    range_hash = xxhash64("partition_no", shiftright("record_offset", _RUN_BITS))
    compacted_df = (
        source_df.join(layout.joinable, list(HOUR_COLUMNS))
        .select(
            *source_df.columns,
            (col("first_file") + pmod(range_hash, col("wanted")))
            .cast("int")
            .alias("file_no"),
        )
        .repartitionByRange(
            sum(checksum.unpacked_bytes for checksum in source_checksums) // SORT_BYTES
            + 1,
            *_ORDER,
        )
        .sortWithinPartitions(*_ORDER)
        .repartitionById(sum(file_counts.values()), "file_no")
        .drop("file_no")
    )
    staging_dir = ScratchFolder(archive.spark, f"{archive.path}/{_STAGED}", "unchecked")
    with archive_defaults(archive.spark):
        compacted_df.write.partitionBy(*HOUR_COLUMNS).parquet(staging_dir.path)
    if mismatches := source_checksums ^ _hourly_checksums(
        archive_table(archive.spark, staging_dir.path).read()
    ):
        staging_dir.remove()
        raise RuntimeError(
            f"the new files differ from the old ones in {sorted({row[:2] for row in mismatches})}"
        )
    staging_dir.publish(
        f"{archive.path}/{_STAGED}/{staging_dir.name.removeprefix('un')}"
    )
    _swap_in_verified_partitions(archive)
    staging_dir.remove()
    return partitions.frame


def _hourly_checksums(rows: DataFrame) -> set[Row]:
    """Return each hour's row count, sum of row hashes and estimated uncompressed size (`unpacked_bytes`)."""
    checksum = F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))
    payload_lengths = (
        coalesce(byte_length(col(name).cast("string")), lit(0)) for name in _PAYLOAD
    )
    uncompressed_bytes = F.sum(sum(payload_lengths, lit(_ROW_BYTES))).alias(
        "unpacked_bytes"
    )
    return set(
        rows.groupBy(*HOUR_COLUMNS)
        .agg(count("*"), checksum, uncompressed_bytes)
        .collect()
    )


def _swap_in_verified_partitions(archive: ParquetTable) -> None:
    for staged_path in find_files(
        archive.spark,
        f"{archive.path}/{_STAGED}/checked-*/received_day=*/received_hour=*",
    ):
        *_, run_id, day, hour = staged_path.split("/")
        live_path = f"{archive.path}/{day}/{hour}"
        if exists(archive.spark, live_path):
            move(
                archive.spark,
                live_path,
                f"{archive.path}/{RETIRED}/{run_id}/{day}/{hour}",
            )
        move(archive.spark, staged_path, live_path)
