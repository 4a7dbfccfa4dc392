"""The window job: aggregate raw click records into per-url counts, sliding totals and per-minute lookup url counts."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, timestamp_seconds, to_json

from clickmill.operators.decode import (
    decode_with_rejects,
    decode_clicks,
    filter_clicks,
    filter_rejected,
    get_rejected_records,
)
from clickmill.operators.encode import encode_count_records, encode_total_records
from clickmill.operators.joins import MaterializedTable
from clickmill.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    Windows,
    listed_counts,
    sliding_totals,
    url_counts,
)
from clickmill.sinks.console import Printer, print_lines
from clickmill.sinks.tables import ParquetTable
from clickmill.sources.lookup import load_lookup
from clickmill.sources.schemas import CLICK_RECORD_KEY, REJECTED_RECORD_SCHEMA
from clickmill.sources.topics import Topic
from clickmill.storage import cached
from clickmill.streaming.job import StreamJob

CLICKS_VIEW = "clicks"
LOOKUP_VIEW = "url_lookup"
MINUTES_VIEW = "minute_counts"

# Query names of the three outputs, also used as their checkpoint names.
COUNTS_QUERY = "counts"
TOTAL_QUERY = "total"
MINUTES_QUERY = "listed_minutes"

# Name of the console output in reports, alongside the two topic names.
PRINTED_OUTPUT = "stdout"

# The staging table that feeds the outputs, and the click columns they need besides url.
RELAY_QUERY = "decoded"
_RELAY_TIME_COLUMNS = ("event_time", "received_at")

_STEP_STATS_SCHEMA = "step_no int, partition_no bigint, first_offset bigint, last_offset bigint, records bigint, clicks bigint"


@dataclass(frozen=True)
class WindowOptions:
    """Options for the window job.

    `wall_clock` windows the per-url counts by wall-clock time instead of the records' `received_at`.
    `fail_on_bad` fails the job on an invalid record instead of quarantining it.
    `colon_names` writes results in the legacy format, with a colon before each field name.
    `read_once` decodes the topic once into a staging table that feeds the outputs. The table grows with the
    stream, so this suits a backlog. By default each output reads the topic directly, so the job can run indefinitely.
    """

    windows: Windows = DEFAULT_WINDOW_CONFIG
    wall_clock: bool = False
    fail_on_bad: bool = False
    colon_names: bool = False
    read_once: bool = False
    printer: Printer = print_lines


DEFAULT_OPTIONS = WindowOptions()


def start_window_job(
    job: StreamJob,
    records: DataFrame,
    lookup_csv: str,
    counts_topic: Topic,
    totals_topic: Topic,
    options: WindowOptions = DEFAULT_OPTIONS,
    rate_limited_records: DataFrame | None = None,
) -> ParquetTable:
    """Start all three outputs and return the table that stores the printed per-minute counts.

    Wall-clock counts read `rate_limited_records` if given: the same topic, in micro-batches small enough to
    process within one window.
    """
    if job.has_run(TOTAL_QUERY) and job.has_run(RELAY_QUERY) != options.read_once:
        raise ValueError(
            f"the job in {job.folder} was started with read_once={not options.read_once}"
        )
    lookup = load_lookup(job.spark, lookup_csv)
    ingest_fn = relay_clicks if options.read_once else accept_clicks
    clicks = ingest_fn(job, records, options)
    if options.wall_clock:
        # Staged clicks arrive in bursts, one per checkpoint, which would spread unevenly across the windows.
        source_records = (
            records if rate_limited_records is None else rate_limited_records
        )
        publish_wall_clock_counts(
            job,
            decode_clicks(source_records, options.fail_on_bad),
            counts_topic,
            options,
        )
    else:
        publish_url_counts(job, clicks, counts_topic, options)
    publish_sliding_totals(job, clicks, totals_topic, options)
    return print_listed_minutes(job, clicks, lookup, options)


def accept_clicks(
    job: StreamJob, records: DataFrame, options: WindowOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the valid clicks in `records`. Invalid records go to the `rejected` table unless `fail_on_bad` is set."""
    if not options.fail_on_bad:
        job.put_batches("rejected", get_rejected_records(records))
    return decode_clicks(records, options.fail_on_bad)


def relay_clicks(
    job: StreamJob, records: DataFrame, options: WindowOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Like `accept_clicks`, but stage the records in the job's `decoded` table so multiple outputs can share them."""
    if options.fail_on_bad:
        return job.relay(
            RELAY_QUERY,
            decode_clicks(records, fail_on_bad=True).select(
                "url", *_RELAY_TIME_COLUMNS
            ),
        )
    decoded_df = job.relay(
        RELAY_QUERY, decode_with_rejects(records, *_RELAY_TIME_COLUMNS)
    )
    job.put_batches("rejected", filter_rejected(decoded_df))
    return filter_clicks(decoded_df)


def publish_url_counts(
    job: StreamJob,
    clicks: DataFrame,
    topic: Topic,
    options: WindowOptions = DEFAULT_OPTIONS,
) -> None:
    """Publish click counts per url, windowed by recorded processing time so that replays are deterministic."""
    counts = url_counts(clicks, options.windows.count, clock="received_at")
    job.start(
        COUNTS_QUERY,
        topic.stream_writer(encode_count_records(counts, options.colon_names)),
    )


def publish_wall_clock_counts(
    job: StreamJob,
    clicks: DataFrame,
    topic: Topic,
    options: WindowOptions = DEFAULT_OPTIONS,
) -> None:
    """Publish click counts per url, windowed by wall-clock time.

    Spark aligns triggers to the epoch, so with one trigger per window each micro-batch is one window.
    This needs no state and emits the last window immediately, whereas a watermark would hold it back until
    more clicks arrived. The source should be rate-limited so that each micro-batch finishes within its window.
    """
    window_seconds = options.windows.count
    clock = WindowClock(window_seconds)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        topic.send(
            encode_count_records(
                clock.counts_in_next_window(batch_df, batch_id), options.colon_names
            ),
            batch_id,
        )

    job.start(
        "wall_clock_counts",
        clicks.select("url").writeStream.foreachBatch(publish_batch),
        window_seconds,
    )


def process_backlog(
    job: StreamJob,
    records: DataFrame,
    topic: Topic,
    options: WindowOptions = DEFAULT_OPTIONS,
) -> ParquetTable:
    """Publish wall-clock counts while processing a rate-limited backlog, and return a table of per-batch read stats.

    Each micro-batch is decoded once. Its invalid records go to the job's `rejected` table, and its offsets are
    checkpointed when it completes.
    """
    stats_table = job.table("steps", _STEP_STATS_SCHEMA)
    rejected_table = job.table("rejected", REJECTED_RECORD_SCHEMA)
    clock = WindowClock(options.windows.count)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            counts = clock.counts_in_next_window(filter_clicks(cached_df), batch_id)
            topic.send(encode_count_records(counts, options.colon_names), batch_id)
            rejected_table.put_batch(filter_rejected(cached_df), batch_id)
            partition_stats = cached_df.groupBy("partition_no").agg(
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
                count("*").alias("records"),
                count("url").alias("clicks"),
            )
            stats_table.put_batch(
                partition_stats.withColumn("step_no", lit(batch_id + 1)), batch_id
            )

    decoded_df = decode_with_rejects(records, *CLICK_RECORD_KEY)
    job.start(
        "catch_up",
        decoded_df.writeStream.foreachBatch(process_batch),
        options.windows.count,
    )
    return stats_table


def publish_sliding_totals(
    job: StreamJob,
    clicks: DataFrame,
    topic: Topic,
    options: WindowOptions = DEFAULT_OPTIONS,
) -> None:
    """Publish the click total of each sliding window. A late click is dropped only from windows already closed."""
    totals = sliding_totals(clicks, options.windows)
    job.start(
        TOTAL_QUERY,
        topic.stream_writer(encode_total_records(totals, options.colon_names)),
    )


def print_listed_minutes(
    job: StreamJob,
    clicks: DataFrame,
    lookup: MaterializedTable,
    options: WindowOptions = DEFAULT_OPTIONS,
) -> ParquetTable:
    """Print per-minute click counts for the urls in the lookup table, and store those rows in a table.

    Also exposes the stream and the lookup table to SQL through `register_temp_views`.
    """
    register_temp_views(clicks, lookup, options.windows)
    return print_rows(
        job,
        MINUTES_QUERY,
        listed_counts(clicks, lookup, options.windows),
        options.printer,
    )


def register_temp_views(
    clicks: DataFrame,
    lookup: MaterializedTable,
    windows: Windows = DEFAULT_WINDOW_CONFIG,
) -> None:
    """Register the temp views `clicks` (watermarked on `event_time`), `url_lookup` and `minute_counts`.

    `minute_counts` is pre-aggregated by url and window, so joining it to a large lookup table does not shuffle
    individual clicks. It also includes windows before 1970, which Spark's watermark drops when a SQL statement
    does its own windowing.
    """
    url_counts(
        clicks, windows.listed, disorder=windows.disorder
    ).createOrReplaceTempView(MINUTES_VIEW)
    clicks.withWatermark(
        "event_time", f"{windows.disorder} seconds"
    ).createOrReplaceTempView(CLICKS_VIEW)
    lookup.joinable.createOrReplaceTempView(LOOKUP_VIEW)


def print_rows(
    job: StreamJob, name: str, df: DataFrame, printer: Printer = print_lines
) -> ParquetTable:
    """Store each row of a stream in the job's table `name`, then print it as a JSON line."""
    table = job.table(name, df.schema)

    def store_and_print(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = table.put_batch(batch_df, batch_id)
        printer(
            stored_df.select(to_json(struct("*"), {"timeZone": "UTC"}).alias("line"))
        )

    job.for_each_batch(name, df, store_and_print)
    return table


class WindowClock:
    """Assign wall-clock windows to micro-batches, using each window at most once."""

    def __init__(self, seconds: int):
        self._seconds = seconds
        self._claimed_until: int | None = None

    def counts_in_next_window(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Count a micro-batch's `clicks` per url and add the `window_end` of the next unclaimed window."""
        window_end = timestamp_seconds(lit(self.claim_window(resumed=batch_id > 0)))
        return (
            clicks.groupBy("url")
            .agg(count("*").alias("clicks"))
            .withColumn("window_end", window_end)
        )

    def claim_window(self, resumed: bool) -> int:
        """Block until the current window is unclaimed, then claim it and return its end in epoch seconds.

        A `resumed` job skips the window it starts in, because the previous run may have used it.
        """
        if self._claimed_until is None:
            self._claimed_until = self._current_end() if resumed else 0
        while (wait_seconds := self._claimed_until - time.time()) > 0:
            time.sleep(wait_seconds)
        self._claimed_until = self._current_end()
        return self._claimed_until

    def _current_end(self) -> int:
        return (int(time.time()) // self._seconds + 1) * self._seconds
