"""Test the block-wise log operators against plain Python loops. Tiny blocks force carry-over between blocks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_count, col, desc, lit

from clickmill.operators.offsets import (
    count_distinct_offsets,
    get_offset_ranges,
    build_offset_bitmaps,
    deduplicate_by_offset,
    subtract_offset_bitmaps,
)
from clickmill.operators.ordered import (
    top_k,
    with_preceding_aggregates,
    with_remaining_record_counts,
)
from tests.support import frame, sort_rows, collect_sorted_rows

LOG_SCHEMA = "partition_no bigint, record_offset bigint, position bigint, colour string"


@pytest.fixture(scope="module")
def log():
    """Return records with offset gaps, a full bitmap word, many tied positions, null keys and duplicates."""
    rng = random.Random(3)
    partition_offsets = {
        (rng.randrange(3), rng.randrange(-70, 700)) for _ in range(900)
    }
    partition_offsets |= {(0, offset) for offset in range(120, 200)} | {(1, 2**62)}
    rows = [
        (*key, rng.randrange(-600, 600), rng.choice(["red", "", None]))
        for key in sorted(partition_offsets)
    ]
    return rows + rng.choices(rows, k=200) + rows[:1] * 500


def test_count_distinct_offsets_ignores_duplicates(spark, log):
    counts_df = count_distinct_offsets(
        frame(spark, LOG_SCHEMA, log),
        ["colour"],
        extremes={"least": (F.min, "position")},
    )
    counts = Counter(colour for *_, colour in set(log))
    expected = [
        (colour, n, min(row[2] for row in log if row[3] == colour))
        for colour, n in counts.items()
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize("known", [0, 300])
def test_deduplicate_by_offset_drops_duplicates_and_existing_records(
    spark, log, request, broadcast, known
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    key_cols = ["partition_no", "record_offset"]
    existing_rows = log[1 : 1 + 2 * known : 2]
    deduplicated_df = deduplicate_by_offset(
        frame(spark, LOG_SCHEMA, log),
        key_cols,
        frame(spark, LOG_SCHEMA, existing_rows).select(*key_cols) if known else None,
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        set(log) - set(existing_rows)
    )


def test_offset_ranges_cover_each_offset_once(spark, log):
    offset_ranges = collect_sorted_rows(
        get_offset_ranges(frame(spark, LOG_SCHEMA, log))
    )
    covered = [
        (partition, offset)
        for partition, first, last in offset_ranges
        for offset in range(first, last + 1)
    ]
    assert covered == sorted({row[:2] for row in log})


def test_subtract_offset_bitmaps_removes_known_offsets(spark, log):
    bitmaps_df, known_df = (
        build_offset_bitmaps(frame(spark, LOG_SCHEMA, rows), ["partition_no"])
        for rows in (log, log[:400])
    )
    remaining_df = subtract_offset_bitmaps(bitmaps_df, known_df.union(known_df)).agg(
        F.sum(bit_count("bits"))
    )
    assert collect_sorted_rows(remaining_df) == [(len(set(log) - set(log[:400])),)]


@pytest.mark.parametrize("block_bits", [0, 4, 40])
def test_preceding_aggregates_cover_strictly_lower_positions(spark, log, block_bits):
    aggregates = {"highest": (F.max, "record_offset"), "earlier": (F.sum, lit(1))}
    aggregated_df = with_preceding_aggregates(
        frame(spark, LOG_SCHEMA, log),
        ["partition_no"],
        col("position"),
        block_bits,
        aggregates,
    )
    expected = []
    for row in log:
        preceding_offsets = [
            other[1] for other in log if other[0] == row[0] and other[2] < row[2]
        ]
        expected.append(
            (*row, max(preceding_offsets, default=None), len(preceding_offsets) or None)
        )
    assert collect_sorted_rows(aggregated_df) == sort_rows(expected)


def test_remaining_record_counts_cover_distinct_records_at_or_after_position(
    spark, log
):
    start_positions = [
        (partition, position)
        for partition in (0, 2, 5)
        for position in (-900, -1, 0, 0, 7, 8, 599, 900)
    ]
    positions_df = frame(spark, "partition_no bigint, position bigint", start_positions)
    counts_df = with_remaining_record_counts(
        positions_df,
        frame(spark, LOG_SCHEMA, log),
        ["partition_no"],
        2,
        {"low": (F.min, "record_offset")},
    )
    expected = []
    for partition, position in start_positions:
        offsets = {row[1] for row in log if row[0] == partition and row[2] >= position}
        expected.append((partition, position, len(offsets), min(offsets, default=None)))
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


def test_top_k_assigns_unique_ranks(spark):
    df = frame(
        spark,
        "board int, url string, n int",
        [(0, "é", 2), (0, "z", 2), (0, "a", 1), (1, "a", 1)],
    )
    top_df = top_k(df, ["board"], [desc("n"), asc("url")], 2)
    assert collect_sorted_rows(top_df, "board", "place", "url") == [
        (0, 1, "z"),
        (0, 2, "é"),
        (1, 1, "a"),
    ]
