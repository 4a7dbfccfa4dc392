"""Manage a group of streaming queries that start, stop, fail and resume as one job."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickmill.session import stream_defaults
from clickmill.sinks.tables import ParquetTable
from clickmill.storage import exists, list_names, touch

CHECKPOINT_SECONDS = 2

_POLL_SECONDS = 0.1
_STOP_REQUESTS = "stop_requests"


class StreamJob:
    """A group of streaming queries whose checkpoints and tables are stored under `folder`.

    A live job triggers a micro-batch and checkpoints every `checkpoint_seconds`. With `backlog`, it
    processes all available source data and terminates. The folder acts as the job's savepoint: a new
    job on the same folder resumes with the same offsets and open windows.

    When used as a context manager, the job is stopped on exit, even if the block raises.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        backlog: bool = False,
        checkpoint_seconds: float = CHECKPOINT_SECONDS,
    ):
        self.spark = spark
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self._relays: list[StreamingQuery] = []
        self._backlog = backlog
        self._checkpoint_seconds = checkpoint_seconds
        self._old_requests = set(list_names(spark, self.path(_STOP_REQUESTS)))
        self._next_look = 0.0

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: StructType | str, *partition_by: str
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema, partition_by)

    def has_run(self, name: str) -> bool:
        """Return whether a checkpoint exists for the query `name`."""
        return exists(self.spark, checkpoint_path(self.folder, name))

    def watermark(self, name: str) -> str | None:
        """Return the watermark of query `name` at its last micro-batch in this run, as an ISO string or None."""
        (progress,) = (
            query.lastProgress
            for query in self.queries
            if query.name == f"{name} in {self.folder}"
        )
        return progress.eventTime.get("watermark") if progress else None

    def start(
        self, name: str, writer: DataStreamWriter, trigger_seconds: float | None = None
    ) -> None:
        """Start one query. `name` identifies its checkpoint, so it must stay the same across runs."""
        if self._backlog:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{trigger_seconds or self._checkpoint_seconds} seconds"
            )
        writer = writer.option("checkpointLocation", checkpoint_path(self.folder, name))
        with stream_defaults(self.spark):
            self.queries.append(writer.queryName(f"{name} in {self.folder}").start())

    def append(self, name: str, df: DataFrame, *partition_by: str) -> ParquetTable:
        """Append a stream to the job's table `name` with exactly-once semantics."""
        table = self.table(name, df.schema, *partition_by)
        self.start(name, table.stream_writer(df))
        return table

    def put_batches(self, name: str, df: DataFrame) -> ParquetTable:
        """Like `append`, but write one directory per non-empty micro-batch and avoid a growing file sink log."""
        table = self.table(name, df.schema)
        self.for_each_batch(name, df, table.put_batch)
        return table

    def relay(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a stream in the job's table `name` so it is computed once for all downstream queries.

        Spark does not share work between streaming queries, so each would otherwise read the source separately.
        """
        table = self.append(name, df)
        self._relays.append(self.queries[-1])
        if self._backlog:
            self._watch(
                until=lambda: not self._relays[-1].isActive or self._is_asked_to_stop()
            )
        return table.stream()

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Call `handler` with each micro-batch and its batch id. The last batch is replayed after a failure."""
        self.start(name, df.writeStream.foreachBatch(handler))

    def wait(self) -> None:
        """Block until all queries terminate or `request_stop` is called for the job's folder.

        If one query fails, the others are stopped and its error is raised.
        """
        self._watch(until=self._is_asked_to_stop)
        self._stop_between_batches()

    def drain(self) -> None:
        """Process all available source data, then stop a live job. Failures are handled as in `wait`."""
        self._catch_up(self._relays)
        self._catch_up([query for query in self.queries if query not in self._relays])
        self._stop_between_batches()

    def stop(self) -> None:
        """Stop all queries immediately. Any in-flight micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()

    def _watch(self, until: Callable[[], bool]) -> None:
        while (active_queries := self._healthy_queries()) and not until():
            _poll_query(active_queries[0])

    def _catch_up(self, queries: list[StreamingQuery]) -> None:
        with ThreadPoolExecutor(max(len(queries), 1)) as pool:
            futures = [pool.submit(query.processAllAvailable) for query in queries]
            self._watch(until=lambda: all(future.done() for future in futures))

    def _healthy_queries(self) -> list[StreamingQuery]:
        """Return the active queries. If any query has failed, stop the others and raise its error."""
        active_queries = [query for query in self.queries if query.isActive]
        for query in self.queries:
            if error := query.exception():
                self.stop()
                raise error
        return active_queries

    def _stop_between_batches(self) -> None:
        """Stop each query gracefully, after it finishes and checkpoints its current micro-batch."""
        last_batch_times = {
            query.id: _last_batch(query) for query in self._healthy_queries()
        }
        while active_queries := self._healthy_queries():
            for query in active_queries:
                if (
                    not query.status["isTriggerActive"]
                    or _last_batch(query) != last_batch_times[query.id]
                ):
                    query.stop()
            _poll_query(active_queries[0])

    def _is_asked_to_stop(self) -> bool:
        if time.monotonic() < self._next_look:
            return False
        self._next_look = time.monotonic() + self._checkpoint_seconds
        return not self._old_requests.issuperset(
            list_names(self.spark, self.path(_STOP_REQUESTS))
        )


def checkpoint_path(folder: str, name: str = "") -> str:
    """Return the checkpoint location of query `name` in `folder`, or the checkpoint root if `name` is empty."""
    return f"{folder}/checkpoints/{name}".rstrip("/")


def request_stop(spark: SparkSession, folder: str) -> None:
    """Signal the job running on `folder` to stop at its next checkpoint. Works across processes."""
    touch(spark, f"{folder}/{_STOP_REQUESTS}/{uuid.uuid4().hex}")


@contextmanager
def backlog_run(spark: SparkSession, folder: str) -> Iterator[StreamJob]:
    """Yield a job in backlog mode and, on exit, wait for it to process all available data."""
    with StreamJob(spark, folder, backlog=True) as job:
        yield job
        job.wait()


def _poll_query(query: StreamingQuery) -> None:
    """Wait briefly for termination. Failures are left to the next health check, which also stops the other queries."""
    with suppress(StreamingQueryException):
        query.awaitTermination(_POLL_SECONDS)


def _last_batch(query: StreamingQuery) -> str | None:
    """Return the start timestamp of the last completed micro-batch, if any."""
    progress = query.lastProgress
    return progress.timestamp if progress else None
