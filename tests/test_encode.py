"""Tests for serializing records and publishing them to topics."""

import uuid
import zlib

from pyspark.sql.functions import inline

from clickmill.batch.loads import publish_clicks
from clickmill.operators.decode import decode_clicks
from clickmill.operators.encode import (
    click_records,
    encode_count_records,
    encode_total_records,
)
from clickmill.plans.ingest import publish_click_records
from clickmill.sources.schemas import RECORD_SCHEMA
from clickmill.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.support import (
    timestamp_at,
    to_json_bytes,
    frame,
    sort_rows,
    make_history_row,
    collect_sorted_rows,
    write_tables,
)

URLS = [
    "/a",
    "",
    '/"quoted"',
    "/back\\slash",
    "/tab\tand\nbreak",
    "/\x01",
    "/é/😀",
    "/\N{LINE SEPARATOR}\x7f",
    "/" + "x" * 5000,
]

KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


def test_click_record_is_compact_json_keyed_by_quoted_url(spark):
    records_df = click_records(
        frame(spark, "click_history", [(timestamp_at(1), url, 17) for url in URLS])
    )
    keys_by_url = {url: to_json_bytes(url) for url in URLS}
    expected = [
        (key, to_json_bytes({"url": url, "time": 17}), zlib.crc32(key) % 4, 1)
        for url, key in keys_by_url.items()
    ]
    assert collect_sorted_rows(
        records_df, "record_key", "record_value", "partition_no", "record_ts"
    ) == sort_rows(expected)
    assert collect_sorted_rows(records_df.select(inline("headers")).distinct()) == [
        ("header_key", b"header_value")
    ]


def test_published_clicks_round_trip_and_invalid_rows_are_rejected(spark, folder):
    valid_rows = [
        (timestamp_at(i), url, 2**63 - 1 if i else 0) for i, url in enumerate(URLS)
    ] * 2
    invalid_rows = [
        (timestamp_at(0), None, 1),
        (timestamp_at(1), "/a", None),
        (timestamp_at(2), "/a", -1),
    ]
    topic = FolderTopic(spark, "clicks", f"{folder}/clicks")
    rejected_df = publish_clicks(
        frame(spark, "click_history", valid_rows + invalid_rows), topic, folder
    )
    decoded_df = decode_clicks(topic.read(), fail_on_bad=True)
    assert collect_sorted_rows(
        decoded_df, "event_time", "url", "click_time"
    ) == collect_sorted_rows(frame(spark, "click_history", valid_rows))
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        frame(spark, "click_history", invalid_rows)
    )


def test_each_url_maps_to_one_partition_and_all_partitions_are_used(spark, folder):
    history = [make_history_row(second, f"/url/{second % 40}") for second in range(120)]
    published_df = publish_click_records(
        spark, write_tables(folder, click_history=history)
    )
    key_partition_pairs = set(
        collect_sorted_rows(published_df, "record_key", "partition_no")
    )
    assert published_df.count() == 120
    assert len(key_partition_pairs) == 40
    assert {partition for _, partition in key_partition_pairs} == {0, 1, 2, 3}
    assert set(collect_sorted_rows(published_df, "topic", "hdr_key", "hdr_value")) == {
        ("clicks", "header_key", "header_value")
    }


def test_count_record_is_keyed_by_unquoted_url(spark):
    counts_df = frame(
        spark,
        "url string, clicks bigint, window_end timestamp",
        [('/"a"', 3, timestamp_at(5))],
    )
    assert collect_sorted_rows(encode_count_records(counts_df)) == [
        (b'/"a"', rb'{"key":"/\"a\"","count":3}', 5)
    ]
    assert collect_sorted_rows(
        encode_count_records(counts_df, colon_names=True), "record_value"
    ) == [(rb'{":key":"/\"a\"",":count":3}',)]


def test_total_records_have_unique_uuid_keys(spark):
    totals_df = frame(
        spark, "total bigint, window_end timestamp", [(7, timestamp_at(10))] * 20
    )
    records = collect_sorted_rows(
        encode_total_records(totals_df), "record_key", "record_value"
    )
    assert len({uuid.UUID(key.decode()) for key, _ in records}) == 20
    assert {value for _, value in records} == {b'{"total":7}'}


def test_folder_topic_send_is_idempotent_per_batch_id(spark, folder):
    topic = FolderTopic(spark, "clicks", folder)
    records_df = click_records(frame(spark, "click_history", [make_history_row(0)]))
    for batch_id in (0, 0, 1):
        topic.send(records_df, batch_id)
    assert topic.read().count() == 2


def test_kafka_rows_round_trip_through_record_schema(spark):
    headers = [{"key": "site", "value": b"north"}]
    kafka_df = frame(
        spark,
        KAFKA_SOURCE_SCHEMA,
        [(b"k", b"v", "clicks", 2, 9, timestamp_at(3), 0, headers)],
    )
    records_df = from_kafka(kafka_df)
    assert records_df.dtypes == frame(spark, RECORD_SCHEMA, []).dtypes
    assert collect_sorted_rows(
        records_df, "partition_no", "record_offset", "record_ts"
    ) == [(2, 9, 3)]
    assert (
        to_kafka(records_df).collect()
        == kafka_df.select("key", "value", "headers", "partition").collect()
    )


def test_kafka_topic_reads_from_earliest_offset_with_headers(spark):
    topic = KafkaTopic(
        spark, "clicks", "broker:9092", options={"kafka.group.id": "windows"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "windows",
    }
    expected_read_options = {
        **common_options,
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert expected_read_options.items() <= topic.read_options.items()
    assert topic.write_options == {**common_options, "topic": "clicks"}
