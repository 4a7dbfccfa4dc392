"""Order-dependent operations on a log that avoid sorting an entire log partition in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from clickmill.operators.joins import materialize_table
from clickmill.operators.offsets import AggregateSpec, count_distinct_offsets

# Log2 of the block size: 65,536 offsets, or about one second of epoch microseconds.
OFFSET_BLOCK_BITS = 16
MICROS_BLOCK_BITS = 20

# Most blocks are pre-aggregated to one row before the sweep, so each sweep block spans 64 of them.
_BLOCKS_PER_SWEEP_BITS = 6

_PAIRWISE = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_bits: int,
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add the running sum, minimum or maximum over rows with the same `keys` and a lower `position`.

    The result is null if there is no preceding row. Keys must not be null. The bigint positions are
    bucketed into blocks of `2 ** block_bits`: one window runs within each block, and a second runs over
    one summary row per block. `df` is read twice.
    """
    block_keys = [*keys, "_block"]
    bucketed = df.withColumns(
        {"_position": position, "_block": shiftright(position, block_bits)}
    )
    block_summaries = bucketed.groupBy(*block_keys).agg(
        *(
            agg_fn(input_col).alias(name)
            for name, (agg_fn, input_col) in aggregates.items()
        )
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = block_summaries.select(
        *block_keys,
        *(
            agg_fn(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name, (agg_fn, _) in aggregates.items()
        ),
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy("_position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    within_block = bucketed.withColumns(
        {
            name: agg_fn(input_col).over(preceding_rows)
            for name, (agg_fn, input_col) in aggregates.items()
        }
    )
    combined = {
        name: _PAIRWISE[agg_fn](col(name), col(f"_carried_{name}"))
        for name, (agg_fn, _) in aggregates.items()
    }
    # The window output is already partitioned and sorted by block, as a sort-merge join requires.
    return (
        within_block.join(block_prefixes.hint("merge"), block_keys)
        .withColumns(combined)
        .select(*df.columns, *aggregates)
    )


def with_remaining_record_counts(
    markers: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    block_bits: int,
    extremes: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add to each marker the count of distinct `records` with the same `keys` at or after its `position`.

    Both DataFrames must have a bigint `position` column; `extremes` adds min and max aggregates over
    the same records. Markers and records are processed in one ordered sweep instead of a range join,
    and each block of positions without a marker is pre-aggregated to a single row.
    """
    extremes = extremes or {}
    marker_table = materialize_table(
        markers.withColumn("_start", _block_start(block_bits))
    )
    marked_blocks = marker_table.narrowed(
        marker_table.frame.select(
            *keys, "_start", lit(True).alias("_marked")
        ).distinct()
    )
    bucketed = (
        records.withColumn("_start", _block_start(block_bits))
        .join(marked_blocks.joinable, [*keys, "_start"], "left")
        .withColumn(
            "position", when(col("_marked"), col("position")).otherwise(col("_start"))
        )
    )
    partial_extremes = {f"_own_{name}": spec for name, spec in extremes.items()}
    partial_counts = materialize_table(
        count_distinct_offsets(
            bucketed, [*keys, "position"], "_own_records", partial_extremes
        )
    ).frame
    # The sweep runs in descending order over strictly preceding rows, so shift markers by one to include their position.
    sweep_input = partial_counts.withColumn("_order", -col("position")).unionByName(
        marker_table.frame.withColumn("_order", 1 - col("position")),
        allowMissingColumns=True,
    )
    aggregates = {
        name: (agg_fn, f"_own_{name}")
        for name, (agg_fn, _) in {"records": (F.sum, None), **extremes}.items()
    }
    cumulative = with_preceding_aggregates(
        sweep_input,
        keys,
        col("_order"),
        block_bits + _BLOCKS_PER_SWEEP_BITS,
        aggregates,
    )
    return cumulative.filter(col("_own_records").isNull()).select(
        *markers.columns, coalesce("records", lit(0)).alias("records"), *extremes
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows per `keys`, with a 1-based row number in `rank_col`.

    Spark applies the limit within each input split first, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def _block_start(block_bits: int) -> Column:
    return shiftleft(shiftright("position", block_bits), block_bits)
