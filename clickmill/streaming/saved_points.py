"""Create, restore and inspect savepoints of a window job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from clickmill.operators.joins import MaterializedTable
from clickmill.operators.lists import count_entries_per_url
from clickmill.operators.windows import unshift_clock, window_bounds
from clickmill.sinks.tables import ParquetTable
from clickmill.sources.topics import COUNTS_TOPIC, TOTAL_TOPIC
from clickmill.storage import copy_folder, exists, list_names
from clickmill.streaming.job import StreamJob, checkpoint_path
from clickmill.streaming.windows import (
    COUNTS_QUERY,
    MINUTES_QUERY,
    PRINTED_OUTPUT,
    RELAY_QUERY,
    TOTAL_QUERY,
)

OPEN_WINDOWS_SCHEMA = "output_name string, url string, window_start timestamp, window_end timestamp, n bigint"

_OUTPUT_NAMES_BY_QUERY = {
    COUNTS_QUERY: COUNTS_TOPIC,
    TOTAL_QUERY: TOTAL_TOPIC,
    MINUTES_QUERY: PRINTED_OUTPUT,
}


def create_savepoint(job: StreamJob, savepoint_path: str) -> None:
    """Copy the offsets and window state of all outputs of a stopped job to a new directory, `savepoint_path`."""
    if any(query.isActive for query in job.queries):
        raise ValueError(f"the job in {job.folder} is still running")
    if job.has_run(RELAY_QUERY):
        raise ValueError(
            f"the job in {job.folder} reads its own table of clicks, so it can only be resumed there"
        )
    copy_folder(job.spark, checkpoint_path(job.folder), checkpoint_path(savepoint_path))


def start_from(spark: SparkSession, savepoint_path: str, folder: str) -> None:
    """Initialize a new job `folder` from the savepoint at `savepoint_path`, leaving the savepoint unchanged.

    The restored job re-emits all output written after the savepoint, so it should use its own topics.
    """
    if not exists(spark, checkpoint_path(savepoint_path)):
        raise FileNotFoundError(f"there is no saved point in {savepoint_path}")
    copy_folder(spark, checkpoint_path(savepoint_path), checkpoint_path(folder))


def get_closed_window_cutoffs(job: StreamJob) -> dict[str, Column]:
    """Return the time up to which each output's windows are closed and written.

    The job must have run. No data is scanned.
    """
    return {
        output_name: unshift_clock(lit(job.watermark(query_name)).cast("timestamp"))
        for query_name, output_name in _OUTPUT_NAMES_BY_QUERY.items()
    }


def read_open_windows(
    spark: SparkSession, folder: str, lookup: MaterializedTable | None = None
) -> DataFrame:
    """Read the open windows and their partial click counts `n` from a job folder or savepoint.

    These clicks have not been emitted yet and would be lost if the folder were discarded. Given the job's
    `lookup`, the per-minute counts match what the job would print. Each state partition is read by its own task.
    """
    open_windows = ParquetTable(spark, folder, OPEN_WINDOWS_SCHEMA).no_rows()
    for query_name, output_name in _OUTPUT_NAMES_BY_QUERY.items():
        checkpoint_dir = checkpoint_path(folder, query_name)
        if any(
            commit.isdigit()
            for commit in list_names(spark, f"{checkpoint_dir}/commits")
        ):
            state_df = spark.read.format("statestore").load(checkpoint_dir)
            url = lit(None) if query_name == TOTAL_QUERY else col("key.url")
            query_windows = state_df.select(
                lit(output_name), url, *window_bounds(col("key.window")), "value.*"
            ).toDF(*open_windows.columns)
            if lookup and query_name == MINUTES_QUERY:
                query_windows = query_windows.join(
                    count_entries_per_url(lookup).joinable, "url"
                ).withColumn("n", expr("n * entries"))
            open_windows = open_windows.union(
                query_windows.select(*open_windows.columns)
            )
    return open_windows
