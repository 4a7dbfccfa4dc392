"""Generate random test rows from edge-case values only: ties, boundary values and malformed bytes.

Their ids and partitions do not overlap with the recorded datasets, and some rows are duplicated.
"""

import random

from tests.support import (
    timestamp_at,
    to_json_bytes,
    record,
    make_request,
    make_result_record,
)

_SECONDS_PER_DAY = 86_400
_URLS = [
    *["", " ", "/", "null", "404", "#x", '"', ",", "\\"],
    *["/a", "/a", "/a", "/A", "/a ", "/a?x", "/a#y", "//a//", "/b/c/d"],
    *[
        "/a\t",
        "/a\n",
        "/a\r\nb",
        "/a\x00b",
        "\N{BYTE ORDER MARK}/a",
        "/é",
        "/İ/ß",
        "/ｱ",
        "/😀",
    ],
]


def generate_edge_case_rows(seed=1):
    """Return edge-case rows for each supported table, keyed by table name."""
    chance = random.Random(seed)
    row_factories = {
        "click_records": _random_click_record,
        "click_history": _random_history_row,
        "result_records": _random_result_record,
        "stdout_lines": _random_stdout_row,
        "web_requests": _random_request,
    }
    rows_by_table = {
        name: [make_row(chance, index) for index in range(600)]
        for name, make_row in row_factories.items()
    }
    return {
        **{
            name: rows + chance.choices(rows, k=150)
            for name, rows in rows_by_table.items()
        },
        "url_lookup": [(url,) for url in chance.choices(_URLS, k=30)],
        "url_redirects": [
            (
                -100 - n,
                chance.choice(_URLS),
                _random_url(chance),
                timestamp_at(_random_boundary_time(chance, 1, 2)),
            )
            for n in range(20)
        ],
    }


def _random_boundary_time(chance, step_seconds, max_steps):
    """Return a random multiple of `step_seconds`, either exact or off by about a microsecond or millisecond."""
    return (
        step_seconds * chance.randrange(-max_steps, max_steps)
        + chance.choice([0, 0, 0, 1, -1, 999, 1000, -1000]) / 10**6
    )


def _random_url(chance):
    return chance.choice([*_URLS, None, None])


def _random_click_record(chance, place):
    url = chance.choice(_URLS)
    received_time = _random_boundary_time(chance, 20, 60)
    event_time = received_time + chance.choice(
        [0, 0, 0, 5, 20, -5, -20, -25, -60, -80, -300, -3660]
    )
    jittered_time = int(timestamp_at(event_time).timestamp()) + chance.choice(
        [0, 20, 21, -20, -21]
    )
    payload_time = chance.choice(
        [
            jittered_time,
            jittered_time,
            0,
            -1,
            10**11 - 1,
            10**11,
            2**63 - 1,
            "7",
            None,
            True,
            1.5,
            [],
        ]
    )
    malformed_payloads = [
        None,
        b"\xff",
        b"null",
        to_json_bytes({"url": url}),
        to_json_bytes({"url": [], "time": 1, url: None}),
    ]
    headers = [
        {
            "hdr_key": chance.choice(["site", "site", "Site", None]),
            "hdr_value": chance.choice([b"n", None, b"\xff"]),
        }
        for _ in range(chance.randrange(3))
    ]
    return record(
        65_400 + place // 2 + place // 50,
        time=event_time,
        received=received_time,
        partition=(-1, 2**33)[place % 2],
        record_key=chance.choice(
            [to_json_bytes(url)] * 12 + [None, b"1", b"null", b"x", b""]
        ),
        record_value=chance.choice(
            [to_json_bytes({"url": url, "time": payload_time})] * 12
            + malformed_payloads
        ),
        headers=headers,
    )


def _random_history_row(chance, _):
    return (
        timestamp_at(
            _random_boundary_time(chance, _SECONDS_PER_DAY / 4, 40)
            - 11 * _SECONDS_PER_DAY
        ),
        _random_url(chance),
        chance.choice([None, -1, 0, 2**63 - 1]),
    )


def _random_result_record(chance, place):
    url = chance.choice(_URLS)
    count = chance.choice([0, 1, 5, -4, 10**15, 2**63, 1.0, "3", None])
    prefix = chance.choice(["", ":"])
    count_payload = {f"{prefix}key": _random_url(chance), f"{prefix}count": count}
    total_payload = {f"{prefix}total": count}
    value = chance.choice(
        [
            count_payload,
            count_payload,
            total_payload,
            {":count": 1, "count": count, "key": url},
            None,
            b"5",
            b"\xff",
        ]
    )
    key = chance.choice([url.encode()] * 6 + [None, b"\xff"])
    return make_result_record(
        place // 2,
        value,
        chance.choice(["counts", "total"]),
        key,
        _random_boundary_time(chance, 20, 10),
        11 + place % 2,
    )


def _random_stdout_row(chance, place):
    date = chance.choice(["2025-03-30", "2024-02-29", "2025-02-29", "1969-12-31"])
    time = chance.choice(
        ["23:59:59.999", "00:00:00.000", "24:00:00.000", "12:00:60.000", "12:00:00.5"]
    )
    utc_offset = chance.choice(
        ["Z", "Z", "+01:00", "-09:30", "+14:00", "-00:00", "z", "", "+0100"]
    )
    event_marker = chance.choice(
        [" click "] * 6 + [" click", " Click ", "  click ", " clicked "]
    )
    line_text = f"{date}T{time}{utc_offset}{event_marker}{chance.choice(_URLS)}"
    return (
        -100 - place,
        chance.choice(["north", "", None]),
        timestamp_at(_random_boundary_time(chance, 3600, 30)),
        line_text,
    )


def _random_request(chance, place):
    request_time = (
        _random_boundary_time(chance, 600, 12)
        - chance.choice([2, 2, 2, 3, 8, 9]) * _SECONDS_PER_DAY
    )
    visitor_id = chance.choice([*range(-20, -10), None])
    status = chance.choice([200, 404, None])
    return make_request(
        -100 - place,
        request_time,
        _random_url(chance),
        _random_url(chance),
        visitor_id,
        status,
    )
