"""Rate limits on how much backlog one micro-batch reads. Excess records are deferred, never dropped."""

from __future__ import annotations

from pyspark.sql import SparkSession

THROUGHPUT_KEY = "spark.clickmill.recordsPerCoreSecond"

# Well below one core's decode-and-count throughput, so a rate-limited micro-batch finishes within its window.
DEFAULT_RECORDS_PER_CORE_SECOND = 25_000

# Approximate size of one click record in a Parquet file.
_STORED_RECORD_BYTES = 24


def estimate_record_capacity(spark: SparkSession, seconds: float) -> int:
    """Estimate how many records the session's cores can process in `seconds`."""
    records_per_core_second = float(
        spark.conf.get(THROUGHPUT_KEY, str(DEFAULT_RECORDS_PER_CORE_SECOND))
    )
    return max(
        1,
        int(records_per_core_second * seconds * spark.sparkContext.defaultParallelism),
    )


def file_rate_limit_options(max_records: int | None) -> dict[str, str]:
    """Return options that limit a file stream to about `max_records` per trigger, with a minimum of one file."""
    return (
        {"maxBytesPerTrigger": str(max_records * _STORED_RECORD_BYTES)}
        if max_records
        else {}
    )
