"""SparkSession setup and default configuration for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 200

# Logs compress so well that a few megabytes take seconds to decode, so split small files too.
SCAN_DEFAULTS = {"spark.sql.files.openCostInBytes": "512k"}

# If a JSON payload has duplicate keys, keep the last value.
DECODING_DEFAULTS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# A backlog can have more open windows than fit on the heap, so store state in RocksDB. With changelog
# checkpointing, each checkpoint uploads only what the micro-batch changed.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows before the shuffle, so a hot key sends only a few rows to its task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local disk, the default checkpoint file manager spawns several shell commands for every rename.
LOCAL_STREAM_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The local file system already writes a checksum alongside every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# A task sorts all its rows before a partitioned write, and raw records decompress to ten times their size.
ARCHIVE_DEFAULTS = {
    # A task that writes to fewer partitions than this skips the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Other tasks sort their input split, so limit its size.
    "spark.sql.files.maxPartitionBytes": "32m",
}

SESSION_DEFAULTS = {
    **SCAN_DEFAULTS,
    **DECODING_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps have statistics that let a scan skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job with several outputs uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "clickmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        # Spark does not coalesce the partitions of a cached DataFrame, and the default of 200 is meant for a cluster.
        apply_defaults(
            spark, {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the defaults that are not already set on the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def archive_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings that limit task memory during partitioned writes of raw records."""
    applied_keys = apply_defaults(spark, ARCHIVE_DEFAULTS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the streaming settings while a query starts. The query copies them, so batch queries are unaffected.

    A streaming query's shuffle partition count is fixed on its first run, so default to at least one per core.
    """
    is_local_mode = is_local(spark)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local_mode else _MIN_CLUSTER_PARTITIONS,
    )
    defaults = {
        **SCAN_DEFAULTS,
        **DECODING_DEFAULTS,
        **STREAM_DEFAULTS,
        _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
    }
    applied_keys = apply_defaults(
        spark, defaults | LOCAL_STREAM_DEFAULTS if is_local_mode else defaults
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
