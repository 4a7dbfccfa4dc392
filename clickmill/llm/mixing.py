"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

The mix is a sequence of slots with equal word capacity. Slot i maps to the point frac((i + 1) * golden ratio)
and is assigned to the source whose cumulative weight interval contains that point. The points cover the unit
interval so evenly that any contiguous range of slots, not just the whole mix, is within a few slots of the weights.
Each source's documents are shuffled, concatenated and split into blocks, and its n-th slot gets its n-th block.
The last block is truncated at the source's target. Blocks without a scheduled slot go into overflow slots at the end.

Only the sources table, with one row per source, is sorted in a single task. Documents and slots are ranked
in shards, so the largest task grows with the square root of the largest source's size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from clickmill.llm.documents import (
    ROW_KEY,
    WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    with_row_key,
    replace_text,
    row_key,
    sanitized_text,
    word_count,
)
from clickmill.operators.joins import MaterializedTable, materialize_table
from clickmill.storage import checkpoint_frame

# Use a decimal to avoid losing precision when multiplying by slot numbers in the billions.
GOLDEN_FRACTION = Decimal("0.61803398874989485")

_IDENTITY_COLUMNS = ("doc_id", "source", "text")
_GRID_CELLS = 4096
_REPEATS_PER_TASK = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, using each document at most `max_epochs` times.

    A block has `block_words` words, or fewer if the mix would not fill `min_slots` slots, so that a
    small mix is interleaved as finely as a large one. `seed` controls the shuffle order.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    min_slots: int = 65_536
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the document `sizes`, the `sources` with their targets, and the `pieces`.

    A piece is the part of a document that falls in one slot. It has `slot`, `row_id`, `doc_id` and `epoch`,
    and covers `n_words` words starting at `first_word` (0-based), placed at `slot_offset` within the slot.
    """

    sizes: DataFrame
    sources: MaterializedTable
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return one row per document with its `size`, its source's size and `target`, and the word count `taken`."""
        taken = self.pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        rows = self.sizes.join(taken, "row_id", "left").join(
            self.sources.joinable, "source_key"
        )
        taken = coalesce("taken", lit(0)).alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", taken, "source", "first_slot"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the measured `docs`: one row per use, truncated where a source's last block ends."""
        samples = self.pieces.groupBy("row_id", "epoch").agg(
            F.sum("n_words").cast("int").alias("taken")
        )
        samples = samples.join(self.sizes, "row_id").select(*ROW_KEY, "size", "taken")
        deduped = with_row_key(docs, _IDENTITY_COLUMNS).dropDuplicates(ROW_KEY)
        # AQE can only split a heavily duplicated row's samples across tasks if the texts are checkpointed.
        skewed_keys = (
            self.sizes.groupBy(*ROW_KEY)
            .count()
            .filter(col("count") > _REPEATS_PER_TASK)
        )
        rows = (deduped if skewed_keys.isEmpty() else checkpoint_frame(deduped)).join(
            samples.hint("merge"), ROW_KEY
        )
        words = regexp_extract_all(
            "document.text", lit(f"{WHITESPACE_PATTERN}*+{WORD_CHAR_PATTERN}*+"), 0
        )
        truncated = array_join(F.slice(words, 1, col("taken")), "")
        return replace_text(
            rows,
            when(col("taken") < col("size"), truncated).otherwise(col("document.text")),
        )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return the `doc_id`, `source` and `size` in words of each row of `docs`. A null text has size 0."""
    size = word_count(sanitized_text()).alias("size")
    sizes = docs.select(
        "doc_id", "source", _source_key(), size, *row_key(_IDENTITY_COLUMNS)
    )
    return checkpoint_frame(sizes.withColumn("row_id", monotonically_increasing_id()))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of the documents from `measure_documents` according to the `weight` of each `source`.

    The budget is allocated by weight. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed. Null is treated as a regular source; sources without a positive weight get nothing.
    Documents without words are never sampled. Duplicate rows and rows with a null id count as separate
    documents. The result depends only on the rows and the config, not on row order or partitioning.
    Each source contributes its target rounded to whole words, and at least one word if the target is positive.
    Its last block may therefore be partial, and the few slots assigned to it after that block stay empty.
    """
    sources = materialize_table(_compute_targets(sizes, weights, config))
    total_words = sources.frame.agg(F.sum("target")).first()[0] or 0
    block_words = max(1, min(config.block_words, int(total_words // config.min_slots)))
    n_slots = round(total_words / block_words)
    quota = greatest(F.round("target").cast("bigint"), lit(1))
    quotas = sources.narrowed(
        sources.frame.filter("target > 0").withColumn("quota", quota)
    )
    slots = schedule_slots(sources.frame, n_slots).unionByName(
        _overflow_slots(quotas.frame, n_slots, block_words)
    )
    docs = sizes.join(quotas.joinable, "source_key")
    pieces = _split_into_blocks(docs, block_words, config).join(
        slots, ["source_key", "block"]
    )
    pieces = pieces.select(
        "slot", "slot_offset", "row_id", "doc_id", "epoch", "first_word", "n_words"
    )
    return MixPlan(sizes, sources, pieces)


def schedule_slots(sources: DataFrame, n_slots: int) -> DataFrame:
    """Assign each `slot` to a `source_key` in proportion to `target`; `block` is its rank within the source."""
    return _with_prefix_sum(
        _assign_slots(sources, n_slots), ["slot"], lit(1), "block"
    ).drop("shard")


def _assign_slots(sources: DataFrame, n_slots: int) -> DataFrame:
    running_window = Window.orderBy("source_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = (
        sources.filter("target > 0")
        .withColumn("reach", F.sum("target").over(running_window))
        .withColumn("high", col("reach") / F.max("reach").over(Window.partitionBy()))
        .withColumn("low", lag("high", 1, 0.0).over(Window.orderBy("source_key")))
    )
    # Bin the unit interval into grid cells to turn the point-in-interval range join into an equi-join.
    cells = sequence(floor(col("low") * _GRID_CELLS), floor(col("high") * _GRID_CELLS))
    grid = materialize_table(
        intervals.select("source_key", "low", "high", explode(cells).alias("cell"))
    )
    point = ((col("slot") + 1).cast("decimal(18, 0)") * GOLDEN_FRACTION % 1).cast(
        "double"
    )
    return (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", floor(col("point") * _GRID_CELLS))
        .join(grid.joinable, "cell")
        .filter("low <= point AND point < high")
        .select(
            "slot",
            "source_key",
            floor(col("slot") / (math.isqrt(n_slots) + 1)).alias("shard"),
        )
    )


def _overflow_slots(quotas: DataFrame, n_slots: int, block_words: int) -> DataFrame:
    """Allocate an extra `slot`, numbered from `n_slots`, for each `block` of a source's `quota` that has none."""
    slot_counts = (
        _assign_slots(quotas, n_slots)
        .groupBy("source_key")
        .agg(count("*").alias("dealt"))
    )
    running_window = Window.orderBy("source_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shortfalls = (
        quotas.join(slot_counts, "source_key", "left")
        .fillna(0, "dealt")
        .withColumn("needed", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .filter("needed > dealt")
        .withColumn(
            "end", n_slots + F.sum(col("needed") - col("dealt")).over(running_window)
        )
    )
    blocks = checkpoint_frame(shortfalls).withColumn(
        "block", explode(sequence("dealt", col("needed") - 1))
    )
    return blocks.select(
        "source_key", "block", (col("end") - col("needed") + col("block")).alias("slot")
    )


def _source_key() -> Column:
    return xxhash64("source", isnull("source")).alias("source_key")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    If the first k sources to saturate are capped, the rest get `level` words per unit of weight.
    Any incorrect k underestimates the level, so the correct level is the maximum.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .join(source_weights, "source_key", "left")
        .withColumn(
            "most", when(col("weight") > 0, col("source_size") * config.max_epochs)
        )
    )
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(col("most") / col("weight"), "source_key")
    capped_words = coalesce(
        F.sum("most").over(saturation_order.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    reverse_order = Window.orderBy(
        desc(col("most") / col("weight")), desc("source_key")
    )
    uncapped_weight = F.sum("weight").over(
        reverse_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level = (
        F.sum("source_size").over(global_window) * config.budget - capped_words
    ) / uncapped_weight
    target = coalesce(
        least("most", col("weight") * F.max("level").over(global_window)), lit(0.0)
    )
    return sources.withColumn("level", level).select(
        "source_key", "source_size", "n_docs", target.alias("target")
    )


def _split_into_blocks(
    docs: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Split each source's documents into pieces at block boundaries. Epochs are shuffled separately and concatenated.

    A source contributes `quota` words. Epochs and documents that start past the quota are filtered out before splitting.
    """
    n_shards = ceil(sqrt("n_docs"))
    shuffled = (
        docs.filter("size > 0")
        .withColumn("epoch", explode(lit(list(range(config.max_epochs)))))
        .filter("epoch * source_size < quota")
        .withColumn("lot", xxhash64(lit(config.seed), "epoch", *ROW_KEY))
        .withColumn("shard", col("epoch") * n_shards + pmod("lot", n_shards))
        .select(
            "source_key", "shard", "lot", "row_id", "doc_id", "epoch", "size", "quota"
        )
    )
    spans = _with_prefix_sum(shuffled, ["lot", "row_id"], col("size"), "start").filter(
        "start < quota"
    )
    spans = spans.withColumn("stop", least(col("start") + col("size"), "quota"))
    overlapping_blocks = expr(
        f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    piece_end = least("stop", block_start + block_words)
    return spans.withColumn("block", explode(overlapping_blocks)).withColumns(
        {
            "slot_offset": piece_start - block_start,
            "first_word": piece_start - col("start"),
            "n_words": piece_end - piece_start,
        }
    )


def _with_prefix_sum(
    df: DataFrame, order_by: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each source, ordered by `shard` and then `order_by`."""

    def exclusive_sum(
        value: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    shard_keys = ["source_key", "shard"]
    shard_totals = df.groupBy(*shard_keys).agg(F.sum(value).alias("total"))
    shard_offsets = shard_totals.select(
        *shard_keys,
        exclusive_sum(col("total"), ["source_key"], ["shard"]).alias("carried"),
    )
    local_sums = df.withColumn(
        output_col, exclusive_sum(value, shard_keys, order_by)
    ).join(shard_offsets.hint("merge"), shard_keys)
    return local_sums.withColumn(output_col, col(output_col) + col("carried")).drop(
        "carried"
    )
