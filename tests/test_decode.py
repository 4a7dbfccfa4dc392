"""Tests for decoding click and result records. All malformed payloads here are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from clickmill.operators.decode import (
    decode_clicks,
    inspect_records,
    get_rejected_records,
)
from clickmill.operators.results import decode_results, decode_payload_text
from clickmill.streaming.job import backlog_run
from tests.support import (
    FileStreamSource,
    frame,
    record,
    make_result_record,
    collect_sorted_rows,
)

VALID_PAYLOAD_CASES = [
    (b'{"url":"/a","time":12}', "/a", 12),
    (b'{"url":"/a","time":12,"ver":2,"note":"x"}', "/a", 12),
    (b' { "time" : 12 ,\n "url" : " /A " } ', " /A ", 12),
    (rb'{"url":"\/caf\u00e9\t\"\\","time":0}', '/café\t"\\', 0),
    (rb'{"\u0075rl":"/a","time":1}', "/a", 1),
    (b'{"url":404,"time":"12"}', "404", 12),
    (b'{"url":1.50,"time":"-12"}', "1.5", -12),
    (b'{"url":7, "before":{"url":8}, "url" : -1E+3,"time":1}', "-1000.0", 1),
    (rb'{"ur\u006C":1.0,"t\u0069me":9007199254740993e0}', "1.0", 9007199254740993),
    (b'{"url":1e7,"time":9.223372036854775808e18}', "1.0E7", 0),
    (b'{"url":0.00099,"time":-9.223372036854775808e18}', "9.9E-4", -(2**63)),
    (b'{"url":0.001,"time":0.99999999999999999999e0}', "0.001", 0),
    (b'{"url":9999999.0,"time":2999999999999999999.999999e-18}', "9999999.0", 2),
    (b'{"url":%s,"time":1e-999999999}' % (b"1" * 40), "1" * 40, 0),
    (b'{"url":null,"time":3.7}', "null", 3),
    (b'{"url":true,"time":true}', "true", 1),
    (b'{"url":false,"time":-3.7}', "false", -3),
    (b'{"url":{"a":1},"time":"x"}', "", 0),
    (b'{"url":[1],"time":1e3}', "", 1000),
    (b'{"url":"","time":null}', "", 0),
    (b'{"url":"/a","time":"1.5"}', "/a", 0),
    (b'{"url":"/a","time":9223372036854775807}', "/a", 2**63 - 1),
    (b'{"url":"/a","time":9223372036854775808}', "/a", 0),
    (b'{"url":"/a","time":1e30}', "/a", 0),
    (b'{"url":"/first","time":1,"url":"/last","time":2}', "/last", 2),
    (b'{"before":{"url":"/inner","time":1},"url":"/outer","time":2}', "/outer", 2),
]

INVALID_RECORD_CASES = [
    (b"/a", b'{"url":"/a","time":1}', "bad_key"),
    (b"", b'{"url":"/a","time":1}', "bad_key"),
    (b'"\xff"', None, "bad_key"),
    (b'"/a" 1', b'{"url":"/a","time":1}', "bad_key"),
    (None, None, "no_value"),
    (b"7", b'{"url":"\xff","time":1}', "not_utf8"),
    (None, b"", "not_json"),
    (None, b"{'url':'/a','time':1}", "not_json"),
    (None, b'{"url":"/a","time":1', "not_json"),
    (None, b'{"url":"/a","time":1}}', "not_json"),
    (None, b'{"url":"/a","time":1},2', "not_json"),
    (None, b'{"url":"/a","time":1}] [', "not_json"),
    (None, b'{"url":"/a","time":01}', "not_json"),
    (None, b'{"url":"/a","time":NaN}', "not_json"),
    (None, b'{"url":"/a\tb","time":1}', "not_json"),
    (None, b'[{"url":"/a","time":1}]', "not_object"),
    (None, b"null", "not_object"),
    (None, b'{"URL":"/a","time":1}', "no_url"),
    (None, b"{}", "no_url"),
    (None, b'{"url":null}', "no_time"),
]


def make_click_records_df(spark, key_value_pairs):
    rows = [
        record(offset, record_key=key, record_value=value)
        for offset, (key, value) in enumerate(key_value_pairs)
    ]
    return frame(spark, "click_records", rows)


def test_url_and_time_are_coerced_leniently(spark):
    clicks_df = decode_clicks(
        make_click_records_df(
            spark, [(None, value) for value, *_ in VALID_PAYLOAD_CASES]
        )
    )
    expected = [
        (offset, url, time) for offset, (_, url, time) in enumerate(VALID_PAYLOAD_CASES)
    ]
    assert (
        collect_sorted_rows(clicks_df, "record_offset", "url", "click_time") == expected
    )


def test_rejected_record_keeps_raw_bytes_and_reports_first_error(spark):
    records_df = make_click_records_df(
        spark, [(key, value) for key, value, _ in INVALID_RECORD_CASES]
    )
    actual = collect_sorted_rows(
        get_rejected_records(records_df),
        "record_offset",
        "record_key",
        "record_value",
        "reason",
    )
    assert actual == [
        (offset, *case) for offset, case in enumerate(INVALID_RECORD_CASES)
    ]
    assert decode_clicks(records_df).isEmpty()


def test_event_time_uses_record_timestamp(spark):
    records_df = frame(
        spark,
        "click_records",
        [record(0, time=7.25, record_value=b'{"url":"/a","time":99}')],
    )
    assert collect_sorted_rows(
        decode_clicks(records_df), "event_time", "click_time"
    ) == [(7.25, 99)]


def test_fail_on_bad_reports_partition_and_offset_even_when_all_columns_are_pruned(
    spark,
):
    records_df = frame(
        spark, "click_records", [record(0), record(41, partition=2, record_value=b"{}")]
    )
    with pytest.raises(
        PySparkException, match=r"\(no_url\) in partition 2 at offset 41"
    ):
        decode_clicks(records_df, fail_on_bad=True).count()


def test_streaming_decode_matches_batch_decode(spark, folder):
    rows = [
        record(offset, record_value=value)
        for offset, (value, *_) in enumerate(VALID_PAYLOAD_CASES)
    ]
    rows += [
        record(-1, record_key=key, record_value=value)
        for key, value, _ in INVALID_RECORD_CASES
    ]
    columns = "record_offset", "url", "click_time", "event_time"
    source = FileStreamSource(spark, folder)
    source.add(*rows)
    with backlog_run(spark, folder) as job:
        output_table = job.append("clicks", decode_clicks(source.stream()))
    assert collect_sorted_rows(output_table.read(), *columns) == collect_sorted_rows(
        decode_clicks(frame(spark, "click_records", rows)), *columns
    )


def test_fuzzed_records_match_strict_reference_parser(spark):
    rng = random.Random(7)
    payloads = [value for value, url, _ in VALID_PAYLOAD_CASES if url.startswith("/")]
    key_value_pairs = [
        (
            _corrupt_bytes(b'"/a"', rng, 0.1),
            _corrupt_bytes(rng.choice(payloads), rng, 0.9),
        )
        for _ in range(6000)
    ]
    inspected_df = inspect_records(
        make_click_records_df(spark, key_value_pairs).repartition(2)
    )
    for offset, reason, url, time in collect_sorted_rows(
        inspected_df, "record_offset", "reason", "url", "click_time"
    ):
        assert (reason or (url, time)) == _reference_decode(
            *key_value_pairs[offset]
        ), key_value_pairs[offset]


def test_decode_results_accepts_plain_and_colon_prefixed_field_names(spark):
    cases = [
        ("counts", {"key": "/a", "count": 3}, (True, "/a", 3)),
        ("counts", {":key": '/"b"', ":count": -3}, (True, '/"b"', -3)),
        ("counts", {":count": 1, "count": 2, "key": "/c"}, (True, "/c", 2)),
        ("counts", {":count": 1, "count": None, "key": "/c"}, (False, "/c", None)),
        ("counts", {"key": 5, "count": 1}, (False, None, 1)),
        ("counts", {"key": "/a", "count": 1.0}, (False, "/a", None)),
        ("counts", {"key": "/a", "count": "1"}, (False, "/a", None)),
        ("total", {":total": 2**63 - 1}, (True, None, 2**63 - 1)),
        ("total", {"total": 2**63}, (False, None, None)),
        ("total", {"key": "/a", "count": 3}, (False, None, None)),
        ("total", None, (False, None, None)),
    ]
    rows = [
        make_result_record(offset, value, topic)
        for offset, (topic, value, _) in enumerate(cases)
    ]
    decoded_df = decode_results(
        frame(
            spark,
            "result_records",
            [*rows, make_result_record(99, {"total": 1}, "heartbeat")],
        )
    )
    expected = [
        (offset, *expected_fields) for offset, (*_, expected_fields) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(decoded_df, "record_offset", "readable", "url", "n")
        == expected
    )


def test_null_or_invalid_utf8_payload_decodes_to_empty_string(spark):
    rows = [
        make_result_record(offset, value)
        for offset, value in enumerate([b"ok", b"\xff\xfe", None, b""])
    ]
    decoded_df = decode_payload_text(frame(spark, "result_records", rows))
    expected = [(0, "ok", False), (1, "", True), (2, "", False), (3, "", False)]
    assert (
        collect_sorted_rows(decoded_df, "record_offset", "payload", "bad_text")
        == expected
    )


def _corrupt_bytes(data, rng, probability):
    if rng.random() >= probability:
        return data
    position = rng.randrange(len(data) + 1)
    inserted = rng.choice(
        [
            b"",
            b"\xc3",
            b"\xc3\xa9",
            *(bytes([byte]) for byte in b'"\\{}[],: \n\x000-.e'),
        ]
    )
    return data[:position] + inserted + data[position + rng.randrange(2) :]


def _reference_decode(key, value):
    """Return the rejection reason for an invalid record, or `(url, time)` for a valid one."""
    try:
        json.loads(key.decode())
    except ValueError:
        return "bad_key"
    try:
        payload = json.loads(value.decode(), parse_float=Decimal)
    except ValueError as error:
        return "not_utf8" if isinstance(error, UnicodeDecodeError) else "not_json"
    if not isinstance(payload, dict):
        return "not_object"
    if missing_fields := [name for name in ("url", "time") if name not in payload]:
        return f"no_{missing_fields[0]}"
    time = payload["time"]
    is_number = isinstance(time, int | Decimal) or (
        isinstance(time, str) and re.fullmatch(r"\s*-?\d+\s*", time)
    )
    is_convertible = is_number and (
        isinstance(time, str) or -(2**63) - 1 < time < 2**63
    )
    return payload["url"], int(time) if is_convertible else 0
