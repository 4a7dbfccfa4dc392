"""Readable and writable topics, backed by a Kafka cluster or by a directory that emulates one.

Both implementations read and write rows in `RECORD_SCHEMA`, so jobs are independent of the backend.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from clickmill.operators.encode import CLICK_PARTITIONS, partition_for_key
from clickmill.sinks.tables import ParquetTable
from clickmill.sources.pacing import file_rate_limit_options
from clickmill.sources.schemas import HEADERS_TYPE, RECORD_SCHEMA
from clickmill.storage import ScratchFolder, list_names, make_folder

CLICKS_TOPIC = "clicks"
COUNTS_TOPIC = "counts"
TOTAL_TOPIC = "total"
RESULT_TOPICS = (COUNTS_TOPIC, TOTAL_TOPIC)

# Each send commits a directory named after its exclusive end offset and its batch ID, if any.
_SEND_MARKER_PATTERN = re.compile(r"sent=(\d+)_(\d*)")

# `monotonically_increasing_id` puts the task index in the upper bits and the row index in the lower bits.
# Offsets reserve a smaller range per task.
_ROW_NUMBER_BITS = 33
_RECORDS_PER_TASK = 1 << 27


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. For reads, `name` may be a comma-separated list of topics.

    Requires Spark's `spark-sql-kafka-0-10` package. Writes are at-least-once, and the connector sets
    each record's timestamp to the send time. `options` are passed to the connector unchanged.
    """

    spark: SparkSession
    name: str
    brokers: str
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            # Keying by URL creates a hot partition; this spreads its offsets across many tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        reader = self.spark.read.format("kafka").options(**self.read_options)
        return from_kafka(reader.load(startingOffsets="earliest"))

    def stream(self, max_records: int | None = None) -> DataFrame:
        """Stream the topic, reading at most `max_records` per micro-batch, split proportionally across partitions."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(max_records))
            .load()
        )

    def stream_options(self, max_records: int | None) -> dict[str, str]:
        return (
            {"maxOffsetsPerTrigger": str(max_records)} if max_records else {}
        ) | self.read_options

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that sends a stream of records to the topic."""
        return (
            to_kafka(records).writeStream.format("kafka").options(**self.write_options)
        )

    def send(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Send a batch of records. Not idempotent: resending a batch produces duplicates."""
        to_kafka(records).write.format("kafka").options(**self.write_options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet directory that emulates a topic, with a single writer and exactly-once writes.

    It can also read an archive of a real topic. Like a broker, it assigns each record a partition (by key,
    unless the record specifies one) and a unique offset. Offsets increase from one send to the next but are
    not contiguous. `received_at` defaults to the modification time of the record's file.
    """

    spark: SparkSession
    name: str
    path: str
    partitions: int = CLICK_PARTITIONS

    def read(self) -> DataFrame:
        """Read all records written so far."""
        return ParquetTable(self.spark, self.path, RECORD_SCHEMA).read()

    def stream(self, max_records: int | None = None) -> DataFrame:
        """Stream the records from the beginning. The reader may start before the writer.

        With `max_records`, each micro-batch reads whole files, oldest first, totalling about that many records.
        """
        make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(RECORD_SCHEMA).options(
            **file_rate_limit_options(max_records)
        )
        stream_df = reader.parquet(self.path, recursiveFileLookup=True)
        return stream_df.withColumn(
            "received_at", coalesce("received_at", "_metadata.file_modification_time")
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of records to the directory."""
        return records.writeStream.foreachBatch(self.send)

    def send(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch of records atomically. A `batch_id` that is already committed is not appended again."""
        commits = [
            match.groups()
            for name in list_names(self.spark, self.path)
            if (match := _SEND_MARKER_PATTERN.fullmatch(name))
        ]
        batch_suffix = "" if batch_id is None else str(batch_id)
        assigned_df = self._addressed(
            records, max((int(end_offset) for end_offset, _ in commits), default=0)
        )
        # Fully evaluate even a replayed batch, because Spark only commits the upstream state once it is consumed.
        staging_dir = ScratchFolder(self.spark, self.path, "_incoming")
        observation = Observation()
        ParquetTable(self.spark, staging_dir.path, RECORD_SCHEMA).append(
            assigned_df.observe(observation, F.max("record_offset").alias("offset"))
        )
        if observation.get["offset"] is None or (
            batch_suffix
            and any(batch_suffix == committed_suffix for _, committed_suffix in commits)
        ):
            staging_dir.remove()
        else:
            staging_dir.publish(
                f"{self.path}/sent={observation.get['offset'] + 1}_{batch_suffix}"
            )

    def _addressed(self, records: DataFrame, start_offset: int) -> DataFrame:
        optional_cols = "partition_no", "headers", "received_at"
        missing_cols = {
            name: lit(None) for name in optional_cols if name not in records.columns
        }
        numbered_df = records.withColumns(
            {**missing_cols, "row_number": monotonically_increasing_id()}
        )
        task_index = shiftright("row_number", _ROW_NUMBER_BITS)
        row_index = col("row_number") % (1 << _ROW_NUMBER_BITS)
        row_index = when(row_index < _RECORDS_PER_TASK, row_index).otherwise(
            raise_error("too many records in one partition")
        )
        key_partition = partition_for_key(col("record_key"), self.partitions)
        return numbered_df.withColumns(
            {
                "topic": lit(self.name),
                "partition_no": coalesce(
                    "partition_no", key_partition, col("row_number") % self.partitions
                ),
                "record_offset": start_offset
                + task_index * _RECORDS_PER_TASK
                + row_index,
                "ts_type": lit(0),
            }
        )


Topic = KafkaTopic | FolderTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to `RECORD_SCHEMA`, setting `received_at` to the micro-batch timestamp."""
    return kafka_df.select(
        col("offset").alias("record_offset"),
        col("partition").cast("bigint").alias("partition_no"),
        "topic",
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("record_ts"),
        col("timestampType").alias("ts_type"),
        col("headers").cast(HEADERS_TYPE).alias("headers"),
        current_timestamp().alias("received_at"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. The `headers` and `partition_no` columns are optional."""
    columns = [col("record_key").alias("key"), col("record_value").alias("value")]
    if "headers" in records.columns:
        columns.append(
            col("headers")
            .cast("array<struct<key: string, value: binary>>")
            .alias("headers")
        )
    if "partition_no" in records.columns:
        columns.append(col("partition_no").cast("int").alias("partition"))
    return records.select(*columns)
