"""Helpers for building test inputs and collecting results. Times are given in seconds since `BASE_TIME`."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.sources.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def date_at(days):
    return date(2025, 4, 1) + timedelta(days=days)


def to_json_bytes(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False).encode()


def record(offset, url="/a", time=0, received=None, partition=0, **overrides):
    """Build a valid click topic record, then apply any column `overrides`."""
    return {
        "record_offset": offset,
        "partition_no": partition,
        "topic": "clicks",
        "record_key": to_json_bytes(url),
        "record_value": to_json_bytes(
            {"url": url, "time": int(timestamp_at(time).timestamp())}
        ),
        "record_ts": timestamp_at(time),
        "ts_type": 0,
        "headers": [],
        "received_at": timestamp_at(time if received is None else received),
        **overrides,
    }


def make_result_record(offset, value, topic="counts", key=b"/a", time=0, partition=0):
    """Build a record for a result topic."""
    return (
        offset,
        partition,
        topic,
        key,
        to_json_bytes(value) if isinstance(value, dict) else value,
        timestamp_at(time),
    )


def make_request(
    request_id, time, url="/a", referrer=None, visitor=1, status=200, agent="browser"
):
    return (
        request_id,
        timestamp_at(time),
        "north",
        visitor,
        url,
        referrer,
        status,
        agent,
    )


def make_history_row(time, url="/a"):
    return timestamp_at(time), url, int(timestamp_at(time).timestamp())


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. `schema` is a DDL string or a table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)),
    )


def write_tables(folder, **tables):
    """Write each table to `folder` as a Parquet file and return `folder`."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return folder


def collect_sorted_rows(data, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls first and timestamps in seconds."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sort_rows(
        zip(
            *(_values(table[name]) for name in columns or table.column_names),
            strict=True,
        )
    )


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_parquet_mtimes(folder):
    """Return the modification time of each Parquet file under `folder`, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


class FileStreamSource:
    """A file-based streaming source. Each call to `add` writes a new Parquet file."""

    def __init__(self, spark, folder, table="click_records"):
        self._spark, self._table = spark, table
        self._path = Path(folder) / f"feed_of_{table}"
        self._path.mkdir(parents=True)

    def add(self, *rows):
        # Write to a hidden file and rename it, so a running query never reads a partial file.
        temp_path = self._path / "_incomplete"
        pq.write_table(make_arrow_table(self._table, rows), temp_path)
        temp_path.rename(self._path / f"{len(list(self._path.iterdir()))}.parquet")

    def stream(self):
        return self._spark.readStream.schema(TABLE_SCHEMAS[self._table]).parquet(
            str(self._path)
        )


class CapturingPrinter(list):
    """A printer that captures output lines in a list."""

    def __call__(self, lines):
        self.extend(line for (line,) in lines.collect())


def _values(column):
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    base_micros = int(BASE_TIME.timestamp()) * 10**6
    return [
        None if micros is None else (micros - base_micros) / 10**6
        for micros in column.cast(pa.int64()).to_pylist()
    ]
