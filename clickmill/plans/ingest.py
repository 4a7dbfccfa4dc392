"""Plans for the jobs that publish, decode, validate and load clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from clickmill.batch.compaction import compact_archive, list_hourly_partitions
from clickmill.batch.loads import (
    load_stdout_lines,
    load_until_first_invalid,
    publish_clicks,
)
from clickmill.functions.periods import HOUR, MINUTE, period_index, period_start
from clickmill.functions.records import byte_length, get_last_header
from clickmill.plans.inputs import read_clicks
from clickmill.plans.sql_views import CLICKS_CTE, RECORDS_CTE, STDOUT_LINES_CTE
from clickmill.sinks.archive import ArchiveWriter, archive_table
from clickmill.sources.schemas import CLICK_RECORD_KEY
from clickmill.sources.tables import read_table, stream_table
from clickmill.sources.topics import CLICKS_TOPIC, FolderTopic
from clickmill.storage import new_work_folder
from clickmill.streaming.ingest import (
    archive_records,
    forward_stdout_clicks,
    validate_records,
)
from clickmill.streaming.job import backlog_run


def publish_click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the click history to the click topic and return the records as text."""
    work_dir = new_work_folder(spark, "publish")
    topic = FolderTopic(spark, CLICKS_TOPIC, f"{work_dir}/{CLICKS_TOPIC}")
    publish_clicks(read_table(spark, data_dir, "click_history"), topic, work_dir)
    return topic.read().selectExpr(
        "topic",
        "CAST(partition_no AS INT)",
        "CAST(record_key AS STRING)",
        "CAST(record_value AS STRING)",
        "record_ts",
        "headers[0].hdr_key AS hdr_key",
        "CAST(headers[0].hdr_value AS STRING) AS hdr_value",
    )


CLICK_DECODE_SQL = f"""WITH {CLICKS_CTE}
SELECT partition_no, record_offset, url, click_time, record_ts AS event_time FROM clicks"""


def click_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the recorded click topic into typed rows."""
    return read_clicks(spark, data_dir).select(
        *CLICK_RECORD_KEY, "url", "click_time", "event_time"
    )


CLICK_QUARANTINE_SQL = f"""WITH {CLICKS_CTE}
SELECT DISTINCT partition_no, record_offset, record_ts, reason, octet_length(record_value) AS value_bytes
FROM inspected WHERE reason IS NOT NULL"""


def click_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the click stream and return the quarantined records."""
    with backlog_run(spark, new_work_folder(spark, "validation")) as job:
        tables = validate_records(job, stream_table(spark, data_dir, "click_records"))
    value_bytes = byte_length("record_value").alias("value_bytes")
    return tables.quarantine.read().select(
        *CLICK_RECORD_KEY, "record_ts", "reason", value_bytes
    )


CLICK_STRICT_LOAD_SQL = f"""WITH {CLICKS_CTE},
marked AS (
    SELECT DISTINCT partition_no, record_offset,
           min(record_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_no) AS stopped_at
    FROM inspected)
SELECT partition_no, stopped_at, count(*) FILTER (stopped_at IS NULL OR record_offset < stopped_at) AS loaded,
       count(*) FILTER (record_offset >= stopped_at) AS pending
FROM marked GROUP BY partition_no, stopped_at"""


def click_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each partition up to its first invalid record and return the offset where it stopped."""
    load_result = load_until_first_invalid(
        read_table(spark, data_dir, "click_records"),
        new_work_folder(spark, "strict_load"),
    )
    return load_result.report.drop("load_status")


CLICK_TOPIC_ARCHIVE_SQL = f"""WITH {RECORDS_CTE}
SELECT date_trunc('hour', received_at) AS hour_start, partition_no, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       coalesce(sum(len(headers)), 0)::BIGINT AS header_count
FROM records GROUP BY ALL"""


def click_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw click topic by hour and return archive statistics per hour and partition."""
    with backlog_run(spark, new_work_folder(spark, "archive")) as job:
        archive = archive_records(job, stream_table(spark, data_dir, "click_records"))
    grouped = archive.read().groupBy(
        period_start("received_at", HOUR).alias("hour_start"), "partition_no"
    )
    return grouped.agg(
        count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        coalesce(F.sum(byte_length("record_value")), lit(0)).alias("value_bytes"),
        coalesce(F.sum(array_size("headers")), lit(0)).alias("header_count"),
    )


def click_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic with at least one file per minute, compact it, and return hourly record and file statistics."""
    archive = archive_table(spark, new_work_folder(spark, "compacted_archive"))
    ArchiveWriter(archive).add(
        read_table(spark, data_dir, "click_records"),
        0,
        period_index("received_at", MINUTE),
    )
    pre_compaction_stats = compact_archive(archive).selectExpr(
        "hour_start", "is_over AS compacted", "files AS files_before"
    )
    hourly = archive.read().groupBy(
        period_start("received_at", HOUR).alias("hour_start")
    )
    value_bytes = coalesce(F.sum(byte_length("record_value")), lit(0)).alias(
        "value_bytes"
    )
    hourly = hourly.agg(count("*").alias("records"), value_bytes).join(
        pre_compaction_stats, "hour_start"
    )
    file_columns = "files_before", col("files").alias("files_after"), "stored_bytes"
    hourly = hourly.join(list_hourly_partitions(archive), "hour_start")
    return hourly.select(
        "hour_start", "compacted", "records", "value_bytes", *file_columns
    )


STDOUT_DAILY_INGEST_SQL = f"""WITH {STDOUT_LINES_CTE}
SELECT line_id, site,
       CASE WHEN event_time IS NOT NULL THEN 'click'
            WHEN split_part(line_text, ' ', 2) = 'click' THEN 'damaged' ELSE 'other' END AS status,
       event_time, event_time::DATE AS click_day, url
FROM app_lines"""


def stdout_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load application stdout lines into a daily click table and return the status of each line."""
    tables = load_stdout_lines(
        read_table(spark, data_dir, "stdout_lines"),
        new_work_folder(spark, "stdout_ingest"),
    )
    clicks = tables.clicks.read().selectExpr(
        "line_id", "site", "'click' AS status", "event_time", "click_day", "url"
    )
    malformed_lines = tables.quarantine.read().selectExpr(
        "line_id", "site", "'damaged' AS status"
    )
    other_lines = tables.others.read().selectExpr(
        "line_id", "site", "'other' AS status"
    )
    return clicks.unionByName(
        malformed_lines.union(other_lines), allowMissingColumns=True
    )


STDOUT_TO_CLICK_TOPIC_SQL = f"""WITH {STDOUT_LINES_CTE}
SELECT line_id, site, to_json(url)::VARCHAR AS record_key,
       json_object('url', url, 'time', floor(epoch(event_time))::BIGINT)::VARCHAR AS record_value,
       event_time AS record_ts
FROM app_lines WHERE event_time IS NOT NULL"""


def stdout_to_click_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward clicks from application stdout lines to the click topic and return the records as text."""
    with backlog_run(spark, new_work_folder(spark, "forwarding")) as job:
        topic = FolderTopic(spark, CLICKS_TOPIC, job.path(CLICKS_TOPIC))
        forward_stdout_clicks(job, stream_table(spark, data_dir, "stdout_lines"), topic)
    return topic.read().select(
        get_last_header(col("headers"), "line_id").cast("bigint").alias("line_id"),
        get_last_header(col("headers"), "site").alias("site"),
        col("record_key").cast("string"),
        col("record_value").cast("string"),
        "record_ts",
    )
