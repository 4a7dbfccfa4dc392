"""Plans that run the audits on the recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.audits import content, lateness, log
from clickmill.plans.inputs import read_clicks
from clickmill.plans.sql_views import (
    CLICKS_CTE,
    COMMITS_CTE,
    RECORDS_CTE,
    RESULTS_CTE,
    STDOUT_LINES_CTE,
)
from clickmill.sources.tables import read_table

OFFSET_GAP_AUDIT_SQL = f"""WITH {RECORDS_CTE}
SELECT partition_no, lag(record_offset) OVER in_order + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - first_missing AS missing,
       lag(received_at) OVER in_order AS received_before, received_at AS received_after
FROM records WINDOW in_order AS (PARTITION BY partition_no ORDER BY record_offset) QUALIFY missing > 0"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition of the click topic."""
    return log.find_offset_gaps(read_table(spark, data_dir, "click_records"))


PRODUCER_RETRY_AUDIT_SQL = """
SELECT DISTINCT partition_no, record_offset, min(record_offset) OVER twins AS first_offset,
       dense_rank() OVER twins AS attempt
FROM click_records
WINDOW twins AS (PARTITION BY partition_no, record_ts, record_key, record_value ORDER BY record_offset)
QUALIFY attempt > 1"""


def producer_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records that look like producer retries and inflate the counts."""
    return log.find_producer_retries(read_table(spark, data_dir, "click_records"))


PARTITION_SKEW_REPORT_SQL = """
WITH per_key AS (
    SELECT partition_no, record_key, count(*) AS n, coalesce(sum(octet_length(record_value)), 0) AS size
    FROM (SELECT DISTINCT * FROM click_records) GROUP BY ALL)
SELECT partition_no, sum(n)::BIGINT AS records, sum(n) / avg(sum(n)) OVER () AS load_ratio,
       sum(size)::BIGINT AS value_bytes, count(record_key) AS distinct_keys,
       first(coalesce(try(decode(record_key)), '') ORDER BY n DESC, record_key)
           FILTER (record_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (record_key IS NOT NULL), 0) AS top_key_records
FROM per_key GROUP BY partition_no"""


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew caused by keying on URL, and the hottest key in each partition."""
    return log.partition_load(read_table(spark, data_dir, "click_records"))


def partition_count_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the click topic's read speedup with 4 to 128 partitions, given its hot keys."""
    return log.simulate_partition_counts(read_table(spark, data_dir, "click_records"))


PARTITION_STALL_REPORT_SQL = f"""WITH {RECORDS_CTE},
receipts AS (SELECT DISTINCT partition_no, record_offset, received_at FROM records),
stalls AS (
    SELECT partition_no, lag(received_at) OVER (PARTITION BY partition_no ORDER BY received_at) AS stall_start,
           received_at AS stall_end
    FROM receipts QUALIFY stall_end > stall_start + INTERVAL 20 SECOND)
SELECT *, (SELECT count(*) FROM receipts WHERE received_at > stall_start AND received_at < stall_end) AS other_records
FROM stalls"""


def partition_stall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partition stalls longer than 20 seconds, distinguishing them from topic-wide pauses."""
    return log.find_partition_stalls(read_table(spark, data_dir, "click_records"))


CONSUMER_GROUP_LAG_SQL = f"""WITH {COMMITS_CTE},
logged AS (
    SELECT topic, partition_no, record_offset, record_ts FROM click_records
    UNION SELECT topic, partition_no, record_offset, record_ts FROM result_records),
judged AS (
    SELECT *, coalesce(record_offset >= next_offset, true) AS is_unread
    FROM (SELECT DISTINCT consumer_group, topic FROM positions) JOIN logged USING (topic)
    LEFT JOIN positions USING (consumer_group, topic, partition_no))
SELECT consumer_group, topic, partition_no, next_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS unread,
       make_timestamp(epoch_us(min(record_ts) FILTER (is_unread))) AS oldest_unread
FROM judged GROUP BY ALL"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition of the topics it consumes."""
    results = read_table(spark, data_dir, "result_records")
    records = (
        read_table(spark, data_dir, "click_records")
        .select(*results.columns)
        .union(results)
    )
    return log.consumer_lag(read_table(spark, data_dir, "offset_commits"), records)


LATE_CLICK_REPORT_SQL = f"""WITH {CLICKS_CTE}
SELECT DISTINCT partition_no, record_offset, url, record_ts AS event_time,
       max(record_ts) OVER (PARTITION BY partition_no ORDER BY record_offset
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       (epoch_us(newest_before) - epoch_us(record_ts)) // 1000 AS behind_ms
FROM clicks QUALIFY newest_before > record_ts + INTERVAL 20 SECOND"""


def late_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks that are more than 20 seconds out of order within their partition."""
    return lateness.find_late_clicks(read_clicks(spark, data_dir))


_LOSSES_BY_HORIZON = """
SELECT delay_seconds, (SELECT count(*) FROM clicks) AS clicks, count(window_end) AS lost_clicks,
       count(DISTINCT window_end) AS windows_affected
FROM (SELECT unnest([0, 5, 20, 60, 300, 3600]) AS delay_seconds)
LEFT JOIN (SELECT horizon, date_trunc('minute', record_ts) + INTERVAL 1 MINUTE AS window_end FROM horizons)
    ON epoch_us(horizon) - epoch_us(window_end) >= delay_seconds::BIGINT * 1000000
GROUP BY delay_seconds"""

WATERMARK_DELAY_TRADEOFF_SQL = f"""WITH {CLICKS_CTE},
horizons AS (
    SELECT record_ts, max(record_ts) OVER (ORDER BY epoch_us(received_at)
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM clicks)
{_LOSSES_BY_HORIZON}"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks that one-minute windows would drop under each of six watermark delays."""
    return lateness.count_dropped_by_watermark(
        read_table(spark, data_dir, "click_records")
    )


PARTITION_WATERMARK_TRADEOFF_SQL = f"""WITH {CLICKS_CTE},
views AS (
    SELECT received_at, max(record_ts) FILTER (partition_no = reader) OVER earlier AS newest
    FROM (SELECT *, unnest((SELECT list(DISTINCT partition_no) FROM clicks)) AS reader FROM clicks)
    WINDOW earlier AS (PARTITION BY reader ORDER BY epoch_us(received_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
slowest AS (SELECT received_at, min(newest) AS horizon FROM views GROUP BY ALL HAVING count(newest) = count(*)),
horizons AS (SELECT record_ts, horizon FROM clicks JOIN slowest USING (received_at))
{_LOSSES_BY_HORIZON}"""


def partition_watermark_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks dropped under each of six delays if the watermark tracked the slowest partition."""
    return lateness.count_dropped_by_watermark(
        read_table(spark, data_dir, "click_records"), per_partition=True
    )


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail producer-to-consumer latency per partition and hour."""
    return lateness.delivery_latency_stats(read_table(spark, data_dir, "click_records"))


DAILY_REPORT_READINESS_SQL = f"""WITH {STDOUT_LINES_CTE},
waits AS (
    SELECT event_time::DATE AS click_day, site, make_timestamp(epoch_us(collected_at)) AS collected,
           (epoch_us(collected) - epoch_us(click_day + 1)) / 3600e6 AS hours
    FROM app_lines WHERE event_time IS NOT NULL)
SELECT click_day, site, count(*) AS clicks, max(collected) AS complete_at,
       count(*) FILTER (hours > 0) AS missing_after_0h, count(*) FILTER (hours > 1) AS missing_after_1h,
       count(*) FILTER (hours > 6) AS missing_after_6h, count(*) FILTER (hours > 12) AS missing_after_12h
FROM waits GROUP BY ALL"""


def daily_report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stdout clicks a report would miss 0, 1, 6 and 12 hours after midnight, per day and region."""
    return lateness.daily_report_completeness(
        read_table(spark, data_dir, "stdout_lines")
    )


KEY_PAYLOAD_AUDIT_SQL = f"""WITH {CLICKS_CTE}
SELECT url, count(*) AS clicks, count(*) FILTER (key_json IS NULL) AS unkeyed,
       count(*) FILTER (json_type(key_json) <> 'VARCHAR' OR (key_json ->> '$') <> url) AS miskeyed,
       count(DISTINCT partition_no) AS partition_count
FROM (SELECT DISTINCT partition_no, record_offset, url, key_json FROM clicks)
GROUP BY url HAVING unkeyed > 0 OR miskeyed > 0 OR partition_count > 1"""


def key_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs whose records have missing or mismatched keys, or span multiple partitions."""
    return content.find_partition_key_violations(read_clicks(spark, data_dir))


PAYLOAD_CLOCK_AUDIT_SQL = f"""WITH {CLICKS_CTE}
SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN click_time <= 0 THEN 'unset' WHEN click_time >= 100000000000 THEN 'milliseconds'
            WHEN click_time - floor(epoch(record_ts)) > 20 THEN 'ahead'
            WHEN floor(epoch(record_ts)) - click_time > 20 THEN 'behind' ELSE 'in_step' END AS verdict,
       count(DISTINCT (partition_no, record_offset)) AS clicks
FROM clicks GROUP BY ALL"""


def payload_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clock skew between payload timestamps and record timestamps, per hour."""
    return content.audit_clock_skew(read_clicks(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""WITH {CLICKS_CTE},
objects AS (SELECT DISTINCT partition_no, record_offset, received_at, doc FROM parsed WHERE json_type(doc) = 'OBJECT')
SELECT member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_kind,
       count(*) AS records, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT received_at, unnest(json_keys(doc)) AS member_name, unnest(json_type(doc, '$.*')) AS kind FROM objects)
GROUP BY ALL"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in click payloads, and when each was first and last seen."""
    return content.profile_payload_fields(read_table(spark, data_dir, "click_records"))


RESULT_TOPICS_RECONCILE_SQL = f"""WITH {RESULTS_CTE}
SELECT date_trunc('minute', record_ts - to_seconds(if(topic = 'total', 20, 0))) AS minute_start,
       sum(if(topic = 'counts', n, 0))::BIGINT AS counts_sum, sum(if(topic = 'total', n, 0))::BIGINT AS totals_sum,
       2 * counts_sum - totals_sum AS difference
FROM results WHERE n IS NOT NULL GROUP BY minute_start"""


def result_topics_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published counts with published totals per minute to detect lost or duplicate results."""
    return content.reconcile_results(read_table(spark, data_dir, "result_records"))
