"""Plans that consume the result topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from clickmill.audits.log import consumer_lag
from clickmill.operators.offsets import count_distinct_offsets
from clickmill.plans.sql_views import COMMITS_CTE, RESULTS_CTE
from clickmill.sinks.versions import VersionedTable
from clickmill.sources.replay import LogReplayBatches
from clickmill.sources.schemas import RESULT_RECORD_KEY
from clickmill.sources.tables import read_table, stream_table
from clickmill.sources.topics import RESULT_TOPICS
from clickmill.storage import checkpoint_frame, new_work_folder
from clickmill.streaming.job import backlog_run
from clickmill.streaming.results import (
    RESULT_GROUP,
    CommitStore,
    load_results,
    tail_results,
    tail_results_as_group,
)
from clickmill.streaming.serving import keep_latest_counts, get_active_counts

logger = logging.getLogger(__name__)

_LOG = ["topic", "partition_no"]

RESULT_TAIL_SQL = """
SELECT topic, partition_no, record_offset, coalesce(try(decode(record_value)), '') AS payload,
       record_value IS NOT NULL AND try(decode(record_value)) IS NULL AS bad_text
FROM result_records WHERE topic IN ('counts', 'total')"""


def result_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both result topics from the earliest offset, printing and returning every payload."""
    with backlog_run(spark, new_work_folder(spark, "tail")) as job:
        payload_table = tail_results(
            job, stream_table(spark, data_dir, "result_records")
        )
    return payload_table.read()


RESULT_TAIL_RESUME_SQL = f"""WITH {COMMITS_CTE}
SELECT DISTINCT topic, partition_no, record_offset, coalesce(try(decode(record_value)), '') AS payload
FROM result_records JOIN positions USING (topic, partition_no)
WHERE topic IN ('counts', 'total') AND consumer_group = '{RESULT_GROUP}' AND record_offset >= next_offset"""


def result_tail_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both result topics from the consumer group's committed offsets."""
    commits_df = read_table(spark, data_dir, "offset_commits")
    with backlog_run(spark, new_work_folder(spark, "group_tail")) as job:
        tail = tail_results_as_group(
            job,
            stream_table(spark, data_dir, "result_records"),
            commits_df,
            RESULT_GROUP,
        )
    return tail.payloads.read().drop("bad_text")


RESULT_GROUP_HANDOVER_SQL = """
WITH records AS (
    SELECT DISTINCT topic, partition_no, record_offset, epoch_us(record_ts) AS stamp
    FROM result_records WHERE topic IN ('counts', 'total')),
arrivals AS (
    SELECT *, max(stamp) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS arrival,
           3 * (arrival - min(stamp) OVER ()) AS way, max(stamp) OVER () - min(stamp) OVER () AS width,
           1 + (way >= width)::INT + (way >= 2 * width)::INT AS delivery
    FROM records),
logs AS (
    SELECT topic, partition_no, count(*) AS n, count(*) FILTER (delivery = 2) AS first_run,
           count(*) FILTER (delivery = 3) AS later, max(record_offset) FILTER (delivery = 2) + 1 AS handover_offset,
           max(record_offset) + 1 AS log_end
    FROM arrivals GROUP BY ALL)
SELECT topic, partition_no, n - first_run - later * sign(first_run) AS skipped, first_run,
       later * sign(first_run) AS second_run, handover_offset, CASE WHEN first_run > 0 THEN log_end END AS next_offset
FROM logs"""


def result_group_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a consumer group handover and return record counts and offsets per partition.

    The results are replayed in three batches. One consumer joins after the first batch,
    and a second consumer resumes from its committed offsets.
    """
    folder = new_work_folder(spark, "handover")
    records_df = read_table(spark, data_dir, "result_records").filter(
        col("topic").isin(*RESULT_TOPICS)
    )
    batches = LogReplayBatches(records_df, 3)
    commit_store = CommitStore(spark, f"{folder}/commits")

    def run_consumer(
        run_name: str, join_after_batch: int, stop_after_batch: int
    ) -> DataFrame:
        stream_df = batches.through(
            stream_table(spark, data_dir, "result_records"), stop_after_batch
        )
        with backlog_run(spark, f"{folder}/{run_name}") as job:
            existing_df = batches.through(records_df, join_after_batch)
            tail = tail_results_as_group(
                job,
                stream_df,
                commit_store.read(),
                RESULT_GROUP,
                present=existing_df,
                store=commit_store,
            )
        return tail.payloads.read().groupBy(*_LOG).agg(count("*").alias(run_name))

    def report_lag(phase: str) -> None:
        lag_df = consumer_lag(commit_store.read(), records_df)
        total_lag = (
            VersionedTable(spark, f"{folder}/lag", lag_df.schema)
            .write(lag_df)
            .agg(F.sum("unread"))
            .first()[0]
        )
        logger.info(
            "%s the second run, the group lags by %d records; see %s/lag",
            phase,
            total_lag or 0,
            folder,
        )

    first_run_df = run_consumer("first_run", join_after_batch=1, stop_after_batch=2)
    handover_df = checkpoint_frame(
        commit_store.read().selectExpr(*_LOG, "next_offset AS handover_offset")
    )
    report_lag("before")
    second_run_df = run_consumer("second_run", join_after_batch=3, stop_after_batch=3)
    report_lag("after")
    summary_df = count_distinct_offsets(records_df, _LOG)
    for stats_df in (first_run_df, second_run_df, handover_df, commit_store.read()):
        summary_df = summary_df.join(stats_df, _LOG, "left")
    run_cols = ["first_run", "second_run"]
    skipped_col = expr("records - first_run - second_run AS skipped")
    return summary_df.fillna(0, run_cols).select(
        *_LOG, skipped_col, *run_cols, "handover_offset", "next_offset"
    )


RESULT_DECODE_SQL = f"""WITH {RESULTS_CTE}
SELECT topic, partition_no, record_offset, record_ts,
       n IS NOT NULL AND (topic = 'total' OR url IS NOT NULL) AS readable,
       CASE WHEN readable THEN url END AS url, CASE WHEN readable THEN n END AS n
FROM results"""


def result_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result topics into two typed tables and a quarantine table, and return their union."""
    with backlog_run(spark, new_work_folder(spark, "results")) as job:
        tables = load_results(job, stream_table(spark, data_dir, "result_records"))
    metadata_cols = *RESULT_RECORD_KEY, "record_ts"
    valid_df = tables.counts.read().unionByName(
        tables.totals.read(), allowMissingColumns=True
    )
    quarantined_df = tables.quarantine.read().select(
        *metadata_cols, lit(False).alias("readable")
    )
    return quarantined_df.unionByName(
        valid_df.withColumn("readable", lit(True)), allowMissingColumns=True
    )


LATEST_COUNT_UPSERT_SQL = f"""WITH {RESULTS_CTE}
SELECT try(decode(record_key)) AS url, n AS latest_count, record_ts AS updated_at
FROM results
WHERE topic = 'counts' AND try(decode(record_key)) IS NOT NULL AND (record_value IS NULL OR n IS NOT NULL)
WINDOW newest_first AS (PARTITION BY record_key ORDER BY record_ts DESC, partition_no DESC, record_offset DESC)
QUALIFY n IS NOT NULL AND row_number() OVER newest_first = 1"""


def latest_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each URL's latest published count into a serving table and return its active rows."""
    with backlog_run(spark, new_work_folder(spark, "latest_counts")) as job:
        table = keep_latest_counts(job, stream_table(spark, data_dir, "result_records"))
    return get_active_counts(table)
