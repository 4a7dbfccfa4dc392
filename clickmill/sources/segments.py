"""Stream a stored log in micro-batches of bounded size, with all partitions advancing together.

A broker can serve any offset range, but a file stream reads whole files in modification time order. The log
is therefore split once into segments: files that each hold the next slice of every partition's offsets.
"""

from __future__ import annotations

import time
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, expr, format_string, lit

from clickmill.operators.joins import materialize_table
from clickmill.operators.offsets import build_offset_bitmaps, bitmap_word_index
from clickmill.operators.ordered import OFFSET_BLOCK_BITS, with_preceding_aggregates
from clickmill.sources.schemas import RECORD_SCHEMA
from clickmill.storage import (
    ScratchFolder,
    checkpoint_with_metrics,
    find_files,
    set_modification_time,
)

# Each partition contributes `share` records to every segment. The remainder (`spare`) is assigned round-robin from
# segment `turn`, where the preceding partitions left off; `wrapped` of those wrap around to the first segments.
_RANK_TO_SEGMENT_SQL = """CASE
    WHEN rank < wrapped * (share + 1) THEN rank DIV (share + 1)
    WHEN rank < turn * share + wrapped THEN (rank - wrapped) DIV share
    WHEN rank < (turn + spare - wrapped) * share + spare THEN (rank + turn - wrapped) DIV (share + 1)
    ELSE (rank - spare) DIV share END"""


def write_segments(records: DataFrame, path: str, records_per_segment: int) -> None:
    """Write all rows to a new directory, at most `records_per_segment` distinct per file. Duplicates share a file."""
    spark = records.sparkSession
    bitmaps_df, metrics = checkpoint_with_metrics(
        build_offset_bitmaps(records, ["partition_no"]),
        records=F.sum(bit_count("bits")),
    )
    num_segments = max(1, ceil((metrics["records"] or 0) / records_per_segment))
    allocation_df = (
        bitmaps_df.groupBy("partition_no")
        .agg(F.sum(bit_count("bits")).alias("size"))
        .withColumn(
            "turn",
            (F.sum("size").over(Window.orderBy("partition_no")) - col("size"))
            % num_segments,
        )
        .selectExpr(
            "partition_no",
            "turn",
            f"size DIV {num_segments} AS share",
            f"size % {num_segments} AS spare",
        )
        .withColumn("wrapped", expr(f"greatest(turn + spare - {num_segments}, 0)"))
    )
    aggregates = {"before": (F.sum, bit_count("bits"))}
    ranked_df = with_preceding_aggregates(
        bitmaps_df, ["partition_no"], col("word"), OFFSET_BLOCK_BITS, aggregates
    )
    rank_in_word = expr(
        "bit_count(bits & ~shiftleft(-1L, CAST(record_offset & 63 AS INT)))"
    )
    segmented_df = (
        records.withColumn("word", bitmap_word_index("record_offset"))
        .join(
            materialize_table(
                ranked_df.join(
                    materialize_table(allocation_df).joinable, "partition_no"
                )
            ).joinable,
            ["partition_no", "word"],
        )
        .withColumn("rank", coalesce("before", lit(0)) + rank_in_word)
        .select(
            *records.columns,
            format_string("%012d", expr(_RANK_TO_SEGMENT_SQL)).alias("segment"),
        )
    )
    staging_dir = ScratchFolder(spark, path.rpartition("/")[0], "_segments")
    segmented_df.repartition("segment").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("segment").parquet(staging_dir.path)
    base_epoch_seconds = int(time.time()) - num_segments
    for index, file_path in enumerate(
        find_files(spark, f"{staging_dir.path}/segment=*/*.parquet")
    ):
        set_modification_time(spark, file_path, 1000 * (base_epoch_seconds + index))
    staging_dir.publish(path)


def stream_segments(
    spark: SparkSession, path: str, segments_per_batch: int = 1
) -> DataFrame:
    """Stream the output of `write_segments` from the earliest offsets, `segments_per_batch` segments at a time."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option(
        "maxFilesPerTrigger", segments_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)
