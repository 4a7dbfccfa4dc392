"""Console sink that prints rows from the executors without collecting them."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Printer = Callable[[DataFrame], None]

# Tasks on an executor share one pipe, where writes of up to this many bytes (PIPE_BUF) are atomic.
_ATOMIC_WRITE_BYTES = 4096


def print_lines(lines: DataFrame) -> None:
    """Print every value of a single-column DataFrame of non-null strings directly from the executors.

    Output goes to the executor logs, or to the terminal in local mode. Spark's built-in console
    sink would collect all rows to the driver and then show only the first few.
    """

    def print_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(sys.stdout.fileno(), "wb", closefd=False) as output:
            for batch in filter(len, batches):
                list_array = pa.ListArray.from_arrays(
                    [0, len(batch)], batch[0].cast(pa.binary())
                )
                text, start = pc.binary_join(list_array, b"\n")[0].as_py() + b"\n", 0
                while start < len(text):
                    end = (
                        text.rfind(b"\n", start, start + _ATOMIC_WRITE_BYTES) + 1
                        or text.index(b"\n", start) + 1
                    )
                    output.write(text[start:end])
                    output.flush()
                    start = end
        return iter(())

    lines.mapInArrow(print_partition, lines.schema).write.format("noop").mode(
        "append"
    ).save()
