"""Shared helpers for reading plan inputs from a data directory."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.decode import decode_clicks
from clickmill.sources.lookup import write_lookup_csv
from clickmill.sources.replay import split_equal_intervals, replay
from clickmill.sources.tables import read_table, stream_table


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the recorded click topic as a batch DataFrame."""
    return decode_clicks(read_table(spark, data_dir, "click_records"))


def read_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the recorded click topic as a streaming DataFrame."""
    return decode_clicks(stream_table(spark, data_dir, "click_records"))


def replay_click_records(
    spark: SparkSession, data_dir: str, num_runs: int
) -> Iterator[DataFrame]:
    """Replay the recorded click topic as one stream per job run, split into equal intervals of arrival time."""
    return replay(spark, data_dir, "click_records", split_equal_intervals(num_runs))


def export_lookup_csv(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Export the URL lookup table to `output_dir` in the CSV format the jobs read and return the path."""
    path = f"{output_dir}/listed_urls.csv"
    write_lookup_csv(read_table(spark, data_dir, "url_lookup"), path)
    return path
