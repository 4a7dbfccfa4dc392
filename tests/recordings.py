"""Helpers that write variants of a recorded dataset: one with edge-case rows added, and one with empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq

from clickmill.sources.schemas import TABLE_SCHEMAS
from tests.edge_rows import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_history_row,
    record,
    make_request,
    make_result_record,
)

_URLS = [
    "",
    " ",
    "/",
    "//",
    "null",
    "?",
    "#top",
    '/q="a,b"\\',
    "/tab\t",
    "/Ünï/😀",
    "/" + "long/" * 400,
]
_SECONDS_PER_DAY = 86_400


def write_empty_dataset(source_dir, target_dir):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, 0),
            f"{target_dir}/{name}.parquet",
        )
    return str(target_dir)


def write_edge_case_dataset(source_dir, target_dir):
    random_rows = generate_edge_case_rows()
    for name, rows in _make_edge_case_rows().items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = make_arrow_table(
            name, rows + random_rows.get(name, [])
        ).select(source_table.column_names)
        table = pa.concat_tables(
            [edge_case_table, source_table.cast(edge_case_table.schema)]
        )
        pq.write_table(table, f"{target_dir}/{name}.parquet", row_group_size=5000)
    return str(target_dir)


def _make_edge_case_rows():
    """Return synthetic rows per table, including corrupt bytes and lines, with IDs and partitions unused in the recorded data."""
    payloads = [
        None,
        b"",
        b"\xff\xfe",
        b"{}",
        b"[]",
        b'{"url":"/a"} x',
        b'{"url":null,"time":null}',
        b'{"time":1}',
    ]
    site_headers = [
        {"hdr_key": "site", "hdr_value": value}
        for value in (b"first", None, b"\xff", b"")
    ]
    return {
        "click_records": [
            *(record(i, url, time=5 * i, partition=7) for i, url in enumerate(_URLS)),
            *(
                record(64 + i, partition=7, time=60, record_value=payload)
                for i, payload in enumerate(payloads)
            ),
            *(
                record(200 + i, partition=7, time=90, headers=site_headers[: i + 1])
                for i in range(len(site_headers))
            ),
            *[
                record(
                    2**40, "/copied", time=-_SECONDS_PER_DAY, received=120, partition=7
                )
            ]
            * 300,
            record(0, partition=8, record_key=None, record_value=None, headers=None),
            record(1, partition=9, record_key=b"\xff"),
        ],
        "click_history": [
            make_history_row(-_SECONDS_PER_DAY * i, url)
            for i, url in enumerate([*_URLS, None], start=1)
        ]
        * 2,
        "url_lookup": [(url,) for url in [*_URLS, "/copied", "/copied", None]],
        "lookup_file_lines": [
            (-1, timestamp_at(-20 * _SECONDS_PER_DAY + 7), None),
            *(
                (-2 - i, timestamp_at(-3 * _SECONDS_PER_DAY), text)
                for i, text in enumerate(["/", "/", '""', '"', '"a""b"', "a,"])
            ),
        ],
        "result_records": [
            *(
                make_result_record(i, payload, partition=7)
                for i, payload in enumerate(payloads)
            ),
            *[
                make_result_record(
                    20, {":key": "/a", ":count": 1, "count": -5}, partition=7
                )
            ]
            * 2,
            make_result_record(21, {"key": 1, "count": 2}, key=b"\xff", partition=7),
            make_result_record(22, {"key": "/b", "count": 2.5}, key=b"/b", partition=7),
            make_result_record(0, {"total": 2**63}, "total", partition=7),
            make_result_record(0, {"total": 1}, "Total", partition=7),
        ],
        "offset_commits": [
            ("1", "counts", 7, 5, timestamp_at(0)),
            ("1", "counts", 7, 3, timestamp_at(0)),
            ("1", "counts", 7, 21, timestamp_at(-1)),
            ("ahead", "clicks", 7, 2**50, timestamp_at(0)),
            ("idle", "absent", 0, 0, timestamp_at(0)),
        ],
        "stdout_lines": [
            (-1 - i, None, timestamp_at(0), text)
            for i, text in enumerate(
                [
                    "2025-03-31T23:59:59.999-00:30 click  /two spaces ",
                    "2025-02-30T00:00:00.000Z click /no-such-day",
                    "2025-03-31T00:00:00.000Z click ",
                    " click /no-stamp",
                    "click",
                    None,
                ]
            )
        ]
        * 2,
        "web_requests": [
            *(
                make_request(-1 - i, -_SECONDS_PER_DAY * 5 + i, url, "/", visitor=-5)
                for i, url in enumerate(_URLS)
            ),
            *[
                make_request(
                    -20,
                    -_SECONDS_PER_DAY * 5 - 1,
                    "/",
                    "HTTP://User@WWW.Example.org:80/x",
                    visitor=-5,
                )
            ]
            * 50,
            make_request(
                -21,
                -_SECONDS_PER_DAY * 5,
                None,
                "/only-a-referrer",
                visitor=None,
                status=None,
                agent=None,
            ),
            make_request(-22, -_SECONDS_PER_DAY * 5, "/gone", "/island", status=410),
        ],
        "visitor_labels": [(-5, True), (-6, False)],
        "url_redirects": [
            (-1, "", "/", timestamp_at(0)),
            (-2, "/", "//", timestamp_at(0)),
            (-3, " ", " ", timestamp_at(0)),
            (-4, "?", None, timestamp_at(0)),
        ],
    }
