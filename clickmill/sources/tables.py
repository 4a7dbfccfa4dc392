"""Readers for recorded tables, each stored in the data directory as a file or directory named NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import DECODING_DEFAULTS, apply_defaults
from clickmill.sources.pacing import file_rate_limit_options
from clickmill.sources.schemas import TABLE_SCHEMAS
from clickmill.storage import exists

# Spark ignores files whose names start with an underscore, so this glob matches no data files.
_NO_DATA_FILE = "_withheld"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the whole table, applying defaults for any record decoding settings the session has not set."""
    apply_defaults(spark, DECODING_DEFAULTS)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    withheld: bool = False,
    max_records: int | None = None,
) -> DataFrame:
    """Stream the table from the beginning. By default, all existing data arrives in one micro-batch.

    With `max_records`, each micro-batch reads whole files totalling about that many rows.
    A `withheld` stream exposes no files, so a job restarted without the flag treats them all as new.
    """
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **file_rate_limit_options(max_records)
    )
    # A file stream rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}",
        pathGlobFilter=_NO_DATA_FILE if withheld else None,
    )
