"""Build WARC derivatives: a metadata (WAT) record and a plain-text (WET) record for each response.

Each derivative references its response in `WARC-Refers-To`, and the metadata record also references the text
record. Ids and dates are derived from the response, so a retried task writes identical bytes. Responses are
converted independently, with no shuffle.
"""

from __future__ import annotations

import codecs
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema

from clickmill.llm.batches import split_by_bytes
from clickmill.llm.html_text import Page, parse_page
from clickmill.llm.warc_records import (
    Message,
    decompress_body,
    digest,
    verify_digest,
    dechunk_body,
    format_record,
    parse_message,
    parse_record,
)

MAX_INFLATED_BYTES = 256 << 20

_TEXT_COLUMNS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "source_payload_digest",
)
_RESULT_SCHEMA = pa.schema(
    [(name, pa.string()) for name in _TEXT_COLUMNS]
    + [
        ("source_digests_hold", pa.bool_()),
        ("problem", pa.string()),
        ("record", pa.binary()),
    ]
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def build_derivatives(
    records: DataFrame,
    carry: tuple[str, ...] = (),
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> DataFrame:
    """Return one row per derivative of the serialized WARC records in the binary column `record`.

    Each row has the passthrough columns in `carry`, `record_type` (`metadata` or `conversion`), `record_id`,
    `refers_to`, `target_uri`, `block_digest`, `source_payload_digest`, `source_digests_hold` (null if the source
    declares no digest), `problem`, and the new serialized `record`. Passthrough columns must not use these names.

    Every response gets a metadata record, including duplicates. HTML and plain text of any length also get a
    conversion record, which is empty for an empty page; if the body cannot be decompressed, `problem` says why.
    A body truncated by the crawler or mid-compression-stream is partially converted and flagged `truncated`.
    Other record types are skipped. Null or malformed records and responses without an id yield one error row
    with `problem` set.
    """
    if collisions := {name.lower() for name in carry} & set(_RESULT_SCHEMA.names):
        raise ValueError(
            f"cannot carry {sorted(collisions)}: the result has columns of those names"
        )
    sources = records.select(*carry, coalesce("record", lit(b"")).alias("record"))
    schema = sources.select(*carry).schema
    for field in from_arrow_schema(_RESULT_SCHEMA):
        schema = schema.add(field)
    return sources.mapInArrow(partial(_derive_batches, max_inflated_bytes), schema)


def _derive_batches(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_by_bytes(batch["record"]):
            derived = [
                _derive_records(data, max_bytes)
                for data in batch["record"][row_slice].to_pylist()
            ]
            source_indices = pa.array(
                [index for index, rows in enumerate(derived) for _ in rows], pa.int64()
            )
            derived_batch = pa.RecordBatch.from_pylist(
                [row for rows in derived for row in rows], _RESULT_SCHEMA
            )
            passthrough = [
                column[row_slice].take(source_indices) for column in batch.columns[:-1]
            ]
            yield pa.record_batch(
                [*passthrough, *derived_batch.columns],
                [*batch.schema.names[:-1], *_RESULT_SCHEMA.names],
            )


def _derive_records(data: bytes, max_bytes: int) -> list[dict[str, Any]]:
    try:
        source = parse_record(data)
    except ValueError as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type") != "response":
        return []
    source_id, target_uri, date = map(
        source.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    if not source_id:
        return [{"problem": "no_record_id", "target_uri": target_uri}]

    is_http = source.body.startswith(b"HTTP/")
    response = parse_message(source.body) if is_http else Message("", [], source.body)
    payload, page, truncation_reason = (
        dechunk_body(response),
        None,
        source.get("WARC-Truncated"),
    )
    try:
        content, is_truncated = decompress_body(response, payload, max_bytes)
        page = _parse_response_page(response, content) if is_http else None
        truncation_reason = truncation_reason or (
            "unspecified" if is_truncated else None
        )
        problem = "truncated" if truncation_reason else None
    except ValueError as error:
        problem = str(error)

    declared_digest = source.get("WARC-Payload-Digest")
    # Crawlers differ on whether the payload digest is computed before or after dechunking.
    payload_matches = verify_digest(declared_digest, payload) or verify_digest(
        declared_digest, response.body
    )
    digest_checks = {
        payload_matches,
        verify_digest(source.get("WARC-Block-Digest"), source.body),
    } - {None}
    common_fields = {
        "refers_to": source_id,
        "target_uri": target_uri,
        "source_payload_digest": declared_digest or digest(payload),
        "source_digests_hold": all(digest_checks) if digest_checks else None,
        "problem": problem,
    }

    def build_row(
        record_type: str,
        content_type: str,
        block: bytes,
        concurrent_to: str | None = None,
    ) -> dict[str, Any]:
        block_digest = digest(block)
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {record_type} {block_digest}')}>"
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": (
                truncation_reason if record_type == "conversion" else None
            ),
            "WARC-Block-Digest": block_digest,
            "Content-Type": content_type,
        }
        record_fields = {
            "record_type": record_type,
            "record_id": record_id,
            "block_digest": block_digest,
        }
        return common_fields | record_fields | {"record": format_record(headers, block)}

    text_rows = (
        [
            build_row(
                "conversion",
                "text/plain; charset=utf-8",
                page.text.encode(errors="replace"),
            )
        ]
        if page
        else []
    )
    envelope = _build_envelope(
        source, response, page, len(payload), common_fields["source_payload_digest"]
    )
    block = json.dumps(envelope, separators=(",", ":")).encode()
    return [
        build_row(
            "metadata",
            "application/json",
            block,
            text_rows[0]["record_id"] if text_rows else None,
        ),
        *text_rows,
    ]


def _parse_response_page(response: Message, body: bytes) -> Page | None:
    """Decode and parse an HTML or plain-text response; return None for other media types.

    The encoding comes from the byte order mark, the Content-Type header or the HTML head, falling back to UTF-8.
    """
    content_type = response.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = media_type in ("text/html", "application/xhtml+xml") or (
        not media_type and body.lstrip()[:1] == b"<"
    )
    if not is_html and media_type != "text/plain":
        return None
    encodings = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    encodings += _CHARSET.findall(content_type) or _CHARSET.findall(
        body[: 1024 * is_html].decode("latin-1")
    )
    for encoding in [*encodings, "utf-8"]:
        with suppress(LookupError, UnicodeError):
            # Browsers decode ASCII and ISO-8859-1 as their superset, Windows-1252.
            is_legacy = codecs.lookup(encoding).name in ("ascii", "iso8859-1")
            text = body.decode("cp1252" if is_legacy else encoding, errors="replace")
            break
    return parse_page(text) if is_html else Page(text, None, [], [])


def _build_envelope(
    source: Message,
    response: Message,
    page: Page | None,
    payload_length: int,
    payload_digest: str,
) -> dict:
    status = dict(
        zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
    )
    http_metadata = {
        "Response-Message": status,
        "Headers": _headers_to_dict(response),
        "Entity-Length": payload_length,
    }
    http_metadata["Entity-Digest"] = payload_digest
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload_metadata = {
        "Actual-Content-Length": len(source.body),
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": payload_metadata,
    }
    return {"Envelope": envelope}


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Map header names, in their original case, to values. A repeated header maps to a list of its values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in message.headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
