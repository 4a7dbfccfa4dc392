"""Tests for WARC derivatives, using synthetic responses, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import random
import time
import zlib
from email.parser import BytesParser

import pytest

from clickmill.llm.html_text import parse_page
from clickmill.llm.warc_derivatives import build_derivatives
from clickmill.llm.warc_records import read_warc, write_warc
from tests.support import frame, collect_sorted_rows

SAMPLE_HTML = (
    '<!DOCTYPE html><html><head><meta name="author" content="A &amp; B"><title>Caf&eacute;</title>'
    '<style>p{}</style><script src=app.js>var end = "</p>";</script></head><body><!-- <p>hidden</p> -->'
    '<h1>One   <b>bo</b>ld</h1><p title="a > b">1 < 2<br>see <A HREF="/next?a=1&amp;b=2">the <i>next</i></a> page'
)


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    name, body, http_headers="Content-Type: text/html", kind="response", payload=None
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2025-04-01T00:00:00Z\r\n"
        f"WARC-Target-URI: https://example.com/{name}\r\nWARC-IP-Address: 192.0.2.1\r\n"
        f"WARC-Block-Digest: {sha1_digest(block)}\r\n"
        f"WARC-Payload-Digest: {sha1_digest(payload or body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def collect_derivatives(spark, records, **options):
    records_df = frame(
        spark,
        "name string, record binary, problem string",
        [(*item, "own") for item in records],
    )
    return build_derivatives(records_df, carry=("name",), **options).collect()


def parse_warc_record(record):
    """Parse a record into headers and block with the standard library, verifying its length and digest."""
    warc_header, _, rest = bytes(record).partition(b"\r\n\r\n")
    headers = BytesParser().parsebytes(warc_header.removeprefix(b"WARC/1.1\r\n"))
    block = rest.removesuffix(b"\r\n\r\n")
    assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
        len(rest) - 4,
        sha1_digest(block),
    )
    return headers, block


def test_response_produces_linked_metadata_and_conversion_records(spark):
    source = make_response_record(
        "a",
        SAMPLE_HTML.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n c",
    )
    metadata, conversion = collect_derivatives(spark, [("a", source)])
    (metadata_headers, envelope), (conversion_headers, text) = parse_warc_record(
        metadata.record
    ), parse_warc_record(conversion.record)
    assert (metadata_headers["WARC-Type"], conversion_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_headers["WARC-Refers-To"]
        == conversion_headers["WARC-Refers-To"]
        == metadata.refers_to
        == "<urn:test:a>"
    )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        == conversion.record_id
        != metadata.record_id
    )
    assert (
        metadata_headers["WARC-Target-URI"]
        == conversion_headers["WARC-Target-URI"]
        == "https://example.com/a"
    )
    assert (conversion.source_payload_digest, conversion.source_digests_hold) == (
        sha1_digest(SAMPLE_HTML.encode()),
        True,
    )
    assert text.decode() == "Café\nOne bold\n1 < 2\nsee the next page"

    envelope = json.loads(envelope)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(
        BytesParser().parsebytes(source.removeprefix(b"WARC/1.0\r\n"))
    )
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b; c"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "author", "content": "A & B"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "app.js"},
            {"path": "A@/href", "url": "/next?a=1&b=2", "text": "the next"},
        ],
    }


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress("<p>süß</p>".encode())
    html_header = "Content-Type: text/html"
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        make_response_record(
            "chunks",
            chunked,
            f"{html_header}\r\nTransfer-Encoding: chunked\r\ncontent-encoding: gzip",
            payload=compressed,
        ),
        make_response_record(
            "header",
            "süß".encode("latin-1"),
            "Content-Type: text/plain; charset=ISO-8859-1",
        ),
        make_response_record("meta", "<meta charset=windows-1252>süß".encode("cp1252")),
        make_response_record("mark", "süß".encode("utf-16")),
        make_response_record("nonsense", "süß".encode(), f"{html_header}; charset=hex"),
    ]
    conversions = [
        row
        for row in collect_derivatives(spark, [("any", record) for record in records])
        if row.record_type == "conversion"
    ]
    assert [
        (parse_warc_record(row.record)[1].decode(), row.source_digests_hold)
        for row in conversions
    ] == [("süß", True)] * 5


def test_handles_malformed_and_edge_case_records(spark):
    page = make_response_record("page", b"<p>text</p>")
    gzip_headers = "Content-Type: text/html\r\nContent-Encoding: gzip"
    records = {
        "null": None,
        "junk": b"\xff\x00 no record",
        "cut": page[:-9],
        "nameless": page.replace(b"WARC-Record-ID", b"Other"),
        "request": make_response_record("request", b"", kind="request"),
        "image": make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        "empty": make_response_record("empty", b""),
        "altered": page.replace(b"text<", b"test<"),
        "broken": make_response_record("broken", b"no gzip", gzip_headers),
        "bomb": make_response_record("bomb", gzip.compress(b" " * 2000), gzip_headers),
        "long": make_response_record("long", b"<p>word</p>" * 100_000),
    }
    rows = collect_derivatives(
        spark, [*records.items(), (None, page), (None, page)], max_inflated_bytes=1000
    )
    actual = {
        name: [
            (row.record_type, row.source_digests_hold, row.problem)
            for row in rows
            if row.name == name
        ]
        for name in records
    }
    valid_derivatives = [("metadata", True, None), ("conversion", True, None)]
    assert actual == {
        "null": [(None, None, "not_a_record")],
        "junk": [(None, None, "not_a_record")],
        "cut": [(None, None, "cut_short")],
        "nameless": [(None, None, "no_record_id")],
        "request": [],
        "image": valid_derivatives[:1],
        "empty": valid_derivatives,
        "altered": [("metadata", False, None), ("conversion", False, None)],
        "broken": [("metadata", True, "unreadable_content_encoding")],
        "bomb": [("metadata", True, "inflates_too_far")],
        "long": valid_derivatives,
    }
    texts = {
        row.name: parse_warc_record(row.record)[1]
        for row in rows
        if row.record_type == "conversion"
    }
    assert (texts["empty"], texts["long"]) == (b"", b"\n".join([b"word"] * 100_000))
    duplicates = [bytes(row.record) for row in rows if row.name is None]
    assert (len(duplicates), len(set(duplicates))) == (4, 2)
    assert collect_derivatives(spark, []) == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_write_and_read_round_trip(spark, folder, compression):
    records = [
        (make_response_record(i, bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n" * i),)
        for i in range(4)
    ]
    write_warc(
        frame(spark, "record binary", [*records, (None,)]).repartition(2),
        f"{folder}/archives",
        compression,
    )
    assert (
        collect_sorted_rows(read_warc(spark, f"{folder}/archives"), "record") == records
    )


def test_reader_resumes_after_corrupt_data(spark, tmp_path):
    first = make_response_record("one", b"1")
    second = make_response_record("other", b"2")
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [first, b"junk\nmore junk\n", second]))
    )
    expected = [(0, first), (len(first), b"junk\n"), (len(first) + 15, second)]
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path)), "offset", "record")
        == expected
    )


@pytest.mark.parametrize(
    "markup",
    ["<a ", '<a x="', "<!--", "<script>", "<", "&#1", "9", "<a x=  ", "</title"],
)
def test_parses_unterminated_markup_in_linear_time(markup):
    start_time = time.process_time()
    assert parse_page("first<p>&#" + markup * 50_000).text.startswith("first")
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize(
    "damage",
    [lambda member: member[:40], lambda member: member[:20] + bytes(30) + member[50:]],
)
def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path, damage):
    records = [
        make_response_record(i, random.Random(i).randbytes(10 ** (5 - i)))
        for i in range(5)
    ]
    members = [gzip.compress(record) for record in records]
    members[2] = damage(members[2])
    (tmp_path / "members.warc.gz").write_bytes(b"".join(members) + bytes(512))
    actual = [
        record
        for _, record in collect_sorted_rows(
            read_warc(spark, str(tmp_path)), "offset", "record"
        )
    ]
    assert (actual[:2], actual[-2:]) == (records[:2], records[3:])
    assert b"" in actual[2:-2]


def test_body_is_never_silently_truncated(spark):
    transfer_prefix, content_prefix = (
        f"Content-Type: text/plain\r\n{name}-Encoding: "
        for name in ("Transfer", "Content")
    )
    short_body = b"Dear reader,\nall is well."
    long_body = b" ".join(b"%d" % i for i in range(30_000))
    cases = {
        "joined already": (short_body, f"{transfer_prefix}chunked"),
        "broken chunks": (
            b"4\r\nDear\r\n reader,\nall is well.",
            f"{transfer_prefix}chunked",
        ),
        "two members": (
            gzip.compress(short_body[:9]) + gzip.compress(short_body[9:]) + b"\n",
            f"{content_prefix}gzip",
        ),
        "packed twice": (
            gzip.compress(zlib.compress(short_body, wbits=-15)),
            f"{content_prefix}deflate, gzip",
        ),
        "cut": (gzip.compress(long_body)[:-1000], f"{content_prefix}gzip"),
    }
    records = {name: make_response_record(name, *args) for name, args in cases.items()}
    records["said so"] = records["joined already"].replace(
        b"WARC-Date", b"WARC-Truncated: time\r\nWARC-Date"
    )
    rows = {
        row.name: row
        for row in collect_derivatives(spark, records.items())
        if row.record_type == "conversion"
    }
    texts = {name: parse_warc_record(row.record)[1] for name, row in rows.items()}
    assert long_body.startswith(texts["cut"]) and len(texts.pop("cut")) > 0.9 * len(
        long_body
    )
    assert texts == dict.fromkeys(records.keys() - {"cut"}, short_body)
    truncation_flags = {
        name: (row.problem, parse_warc_record(row.record)[0]["WARC-Truncated"])
        for name, row in rows.items()
        if row.problem
    }
    assert truncation_flags == {
        "cut": ("truncated", "unspecified"),
        "said so": ("truncated", "time"),
    }
