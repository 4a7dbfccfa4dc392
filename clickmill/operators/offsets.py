"""Count and deduplicate log records using offset bitmaps, without shuffling one row per record.

Offsets are dense, so 64 consecutive offsets fit in one bigint word. Duplicates of a record set the
same bit, so any number of them collapse within their input split before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    getbit,
    inline,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from clickmill.operators.joins import materialize_table

# An aggregate function that can be reapplied to its partial results (F.sum, F.min, F.max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

_WORD_BITS = 6
_WORD_SIZE = 1 << _WORD_BITS


def bitmap_word_index(offset: Column | str) -> Column:
    """Return the index of the bitmap word that contains the bit for `offset`."""
    return shiftright(offset, _WORD_BITS)


def build_offset_bitmaps(
    records: DataFrame,
    keys: Sequence[str],
    extremes: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Aggregate offsets into a `bits` bitmap per `keys` and `word`. `keys` must include the partition."""
    bits = bit_or(_offset_bit_mask("record_offset")).alias("bits")
    agg_exprs = (
        agg_fn(input_col).alias(alias)
        for alias, (agg_fn, input_col) in (extremes or {}).items()
    )
    return records.groupBy(
        *keys, bitmap_word_index(_require_offset("record_offset")).alias("word")
    ).agg(bits, *agg_exprs)


def subtract_offset_bitmaps(bitmaps: DataFrame, known_bitmaps: DataFrame) -> DataFrame:
    """Remove the offsets in `known_bitmaps` from `bitmaps`, dropping words that become empty."""
    join_keys = ["partition_no", "word"]
    masks = known_bitmaps.groupBy(*join_keys).agg(
        bitwise_not(bit_or("bits")).alias("mask")
    )
    remaining = coalesce(col("bits").bitwiseAND(col("mask")), "bits")
    return (
        bitmaps.join(masks, join_keys, "left")
        .withColumn("bits", remaining)
        .filter(col("bits") != 0)
        .drop("mask")
    )


def count_distinct_offsets(
    records: DataFrame,
    keys: Sequence[str],
    output_col: str = "records",
    extremes: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Count distinct (`partition_no`, `record_offset`) pairs per `keys`, as `output_col`.

    `extremes` adds min and max aggregates, which are unaffected by duplicates.
    """
    extremes = extremes or {}
    bitmaps = build_offset_bitmaps(
        records, list(dict.fromkeys([*keys, "partition_no"])), extremes
    )
    return bitmaps.groupBy(*keys).agg(
        F.sum(bit_count("bits")).alias(output_col),
        *(agg_fn(alias).alias(alias) for alias, (agg_fn, _) in extremes.items()),
    )


def deduplicate_by_offset(
    df: DataFrame, keys: Sequence[str], known_keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `df` on `keys` and drop rows found in `known_keys`. The last key column must be an offset.

    A first pass over the key columns flags offsets that are already known or duplicated. If the flags
    are small enough to broadcast, only the duplicates are shuffled, and all other rows keep their
    input partition and order. `df` is read up to three times, so it should be cheap to compute.
    """
    *partition_cols, offset_col = keys
    duplicate_bitmaps = materialize_table(
        _build_duplicate_bitmaps(df, known_keys, partition_cols, offset_col)
    )
    if not duplicate_bitmaps.rows:
        return df
    if not duplicate_bitmaps.is_small:
        deduplicated = df.dropDuplicates(list(keys))
        return (
            deduplicated
            if known_keys is None
            else deduplicated.join(known_keys, list(keys), "left_anti").select(
                *df.columns
            )
        )

    def is_flagged(bitmap_col: str) -> Column:
        return (
            coalesce(col(bitmap_col).bitwiseAND(_offset_bit_mask(offset_col)), lit(0))
            != 0
        )

    with_flags = df.withColumn("_word", bitmap_word_index(offset_col)).join(
        duplicate_bitmaps.joinable, [*partition_cols, "_word"], "left"
    )
    new_rows = with_flags.filter(~is_flagged("_known"))
    unique_rows = new_rows.filter(~is_flagged("_copied")).select(*df.columns)
    duplicate_rows = new_rows.filter(is_flagged("_copied")).select(*df.columns)
    return unique_rows.union(duplicate_rows.dropDuplicates(list(keys)))


def get_offset_ranges(records: DataFrame) -> DataFrame:
    """Return each partition's contiguous ranges from `first_offset` to `last_offset`. Ranges may be adjacent."""
    bits = col("bits")
    range_starts = _set_bit_positions(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    range_ends = _set_bit_positions(
        bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    )
    is_full = bits == -1
    boundaries = build_offset_bitmaps(records, ["partition_no"]).select(
        "partition_no",
        shiftleft("word", _WORD_BITS).alias("base"),
        when(is_full, array(lit(0))).otherwise(range_starts).alias("first"),
        when(is_full, array(lit(_WORD_SIZE - 1))).otherwise(range_ends).alias("last"),
    )
    return boundaries.select(
        "partition_no", "base", inline(arrays_zip("first", "last"))
    ).select(
        "partition_no",
        (col("base") + col("first")).alias("first_offset"),
        (col("base") + col("last")).alias("last_offset"),
    )


def _build_duplicate_bitmaps(
    df: DataFrame,
    known_keys: DataFrame | None,
    partition_cols: list[str],
    offset_col: str,
) -> DataFrame:
    """Build bitmaps of offsets that may be duplicated in `df` (`_copied`) or are in `known_keys` (`_known`).

    XOR clears the bit of an offset that occurs twice. If such pairs do not account for a word's row
    count, some offset occurs more than twice, and all offsets in that word are flagged.
    """
    group_keys = [
        *partition_cols,
        bitmap_word_index(_require_offset(offset_col)).alias("_word"),
    ]
    bit_mask = _offset_bit_mask(offset_col)
    seen_bits = bit_or(bit_mask)
    paired_bits = seen_bits.bitwiseXOR(bit_xor(bit_mask))
    duplicate_bits = when(
        count("*") == bit_count(seen_bits) + bit_count(paired_bits), paired_bits
    ).otherwise(seen_bits)
    bitmaps = (
        df.groupBy(*group_keys)
        .agg(duplicate_bits.alias("_copied"))
        .filter(col("_copied") != 0)
    )
    if known_keys is None:
        return bitmaps.withColumn("_known", lit(0))
    return bitmaps.join(
        known_keys.groupBy(*group_keys).agg(seen_bits.alias("_known")),
        [*partition_cols, "_word"],
        "full",
    )


def _require_offset(offset_col: str) -> Column:
    return coalesce(
        offset_col, raise_error(f"cannot tell the copies of a row without {offset_col}")
    )


def _offset_bit_mask(offset_col: str) -> Column:
    return expr(f"shiftleft(1L, CAST({offset_col} & {_WORD_SIZE - 1} AS INT))")


def _set_bit_positions(word: Column) -> Column:
    return F.filter(
        sequence(lit(0), lit(_WORD_SIZE - 1)),
        lambda bit_index: getbit(word, bit_index) == 1,
    )
