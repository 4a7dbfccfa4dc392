"""Executor-side helpers for splitting Arrow batches into bounded chunks and representing their words as arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the words of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def iter_releasing_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield non-empty batches, releasing unused Arrow memory after each so that idle workers do not retain it."""
    for batch in filter(len, batches):
        yield batch
        pa.default_memory_pool().release_unused()


def map_values(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a non-null string or binary column, in chunks of about `slice_bytes`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_releasing_memory(batches):
            for chunk in split_by_bytes(batch, slice_bytes):
                yield func(batch[chunk])

    # Mark the UDF as nondeterministic, or Spark re-evaluates it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the bigint `key` and then by `sort_cols`.

    The caller must bound the group size. Small groups share a batch, which amortizes the per-batch overhead.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in iter_releasing_memory(batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[0][key][0].as_py() != keys[0]
            ):
                yield from func(
                    pa.concat_batches([*buffered, batch[:last_group_start]])
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from func(pa.concat_batches(buffered))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(apply, schema)
    )


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], len(keys) > 0])


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each with a total weight below `limit` plus the weight of its last item."""
    offsets = group_bounds((np.cumsum(weights, dtype=np.int64) - weights) // limit)
    return [slice(start, stop) for start, stop in pairwise(offsets.tolist())]


def split_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    return split_by_weight(pc.binary_length(values).to_numpy(), slice_bytes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the index of the run that each item belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def pack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, which count elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty strings, which must be dropped.
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
