"""Explicit schemas for records, clicks and the input tables. Schema inference is never used."""

HEADERS_TYPE = "array<struct<hdr_key: string, hdr_value: binary>>"

RESULT_RECORD_SCHEMA = (
    "record_offset bigint, partition_no bigint, topic string, "
    "record_key binary, record_value binary, record_ts timestamp"
)

# `record_ts` is the producer timestamp and serves as event time; `received_at` is processing time.
RECORD_SCHEMA = f"{RESULT_RECORD_SCHEMA}, ts_type int, headers {HEADERS_TYPE}, received_at timestamp"

REJECTED_RECORD_SCHEMA = f"{RECORD_SCHEMA}, reason string"

CLICK_SCHEMA = "partition_no bigint, record_offset bigint, url string, click_time bigint, event_time timestamp"

# Deduplication keys: rows that match on these columns are duplicates of the same record.
CLICK_RECORD_KEY = ("partition_no", "record_offset")
RESULT_RECORD_KEY = ("topic", "partition_no", "record_offset")

TABLE_SCHEMAS = {
    "click_records": RECORD_SCHEMA,
    "result_records": RESULT_RECORD_SCHEMA,
    "click_history": "event_time timestamp, url string, click_time bigint",
    "url_lookup": "url string",
    "lookup_file_lines": "line_id bigint, published_at timestamp, line_text string",
    "offset_commits": (
        "consumer_group string, topic string, partition_no bigint, next_offset bigint, committed_at timestamp"
    ),
    "stdout_lines": "line_id bigint, site string, collected_at timestamp, line_text string",
    "web_requests": (
        "request_id bigint, requested_at timestamp, site string, visitor_id bigint, "
        "url string, referrer string, status_code int, agent string"
    ),
    "visitor_labels": "visitor_id bigint, is_robot boolean",
    "url_redirects": "rule_id bigint, from_url string, to_url string, changed_at timestamp",
}
