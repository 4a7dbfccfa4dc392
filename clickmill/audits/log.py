"""Audits of the raw message log. They cover every record, including those that fail to decode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from clickmill.functions.periods import period_index, add_seconds
from clickmill.functions.records import byte_length, decode_utf8
from clickmill.operators.encode import partition_for_key
from clickmill.operators.joins import materialize_table
from clickmill.operators.offsets import count_distinct_offsets, get_offset_ranges
from clickmill.operators.ordered import (
    MICROS_BLOCK_BITS,
    OFFSET_BLOCK_BITS,
    with_preceding_aggregates,
    with_remaining_record_counts,
)
from clickmill.operators.positions import get_latest_commits
from clickmill.operators.windows import DEFAULT_WINDOW_CONFIG
from clickmill.sources.schemas import CLICK_RECORD_KEY
from clickmill.storage import checkpoint_frame

CANDIDATE_PARTITIONS = (4, 8, 16, 32, 64, 128)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets within a partition, with the arrival times of the adjacent records."""
    offset_ranges = with_preceding_aggregates(
        checkpoint_frame(get_offset_ranges(records)),
        ["partition_no"],
        col("first_offset"),
        OFFSET_BLOCK_BITS,
        {"below": (F.max, "last_offset")},
    )
    gaps = offset_ranges.filter(col("first_offset") - 1 > col("below"))
    boundaries = gaps.select(
        "partition_no",
        (col("below") + 1).alias("first_missing"),
        (col("first_offset") - 1).alias("last_missing"),
        explode(array("below", "first_offset")).alias("record_offset"),
    )
    is_before_gap = col("record_offset") < col("first_missing")
    return (
        records.join(materialize_table(boundaries).joinable, list(CLICK_RECORD_KEY))
        .groupBy("partition_no", "first_missing", "last_missing")
        .agg(
            (col("last_missing") - col("first_missing") + 1).alias("missing"),
            F.min(when(is_before_gap, col("received_at"))).alias("received_before"),
            F.min(when(~is_before_gap, col("received_at"))).alias("received_after"),
        )
    )


def find_producer_retries(records: DataFrame) -> DataFrame:
    """Return records that duplicate the partition, timestamp, key and value of a record at a lower offset.

    `first_offset` is the lowest offset in the duplicate group and `attempt` is the record's rank within it.
    Candidates are prefiltered by content hash, so only their bytes are shuffled and compared.
    """
    hashed = records.withColumn(
        "content", xxhash64("partition_no", "record_ts", "record_key", "record_value")
    )
    hash_groups = hashed.groupBy("content").agg(
        (F.min("record_offset") < F.max("record_offset")).alias("repeats")
    )
    candidates = hashed.join(
        materialize_table(hash_groups.filter("repeats").select("content")).joinable,
        "content",
        "left_semi",
    )
    messages = candidates.select(
        *CLICK_RECORD_KEY,
        struct("record_ts", "record_key", "record_value").alias("message"),
    ).distinct()
    ranked = with_preceding_aggregates(
        checkpoint_frame(messages),
        ["partition_no", "message"],
        col("record_offset"),
        OFFSET_BLOCK_BITS,
        {"first_offset": (F.min, "record_offset"), "earlier": (F.sum, lit(1))},
    )
    return ranked.filter(col("earlier") > 0).select(
        *CLICK_RECORD_KEY, "first_offset", (col("earlier") + 1).alias("attempt")
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Return each partition's record and byte counts, load relative to the mean, and most frequent key."""
    with_length = records.withColumn(
        "length", coalesce(byte_length("record_value"), lit(0))
    )
    key_stats = (
        count_distinct_offsets(with_length, ["partition_no", "record_key", "length"])
        .groupBy("partition_no", "record_key")
        .agg(
            F.sum("records").alias("records"),
            F.sum(col("records") * col("length")).alias("value_bytes"),
        )
    )
    sort_key = when(
        col("record_key").isNotNull(),
        struct((-col("records")).alias("minus"), "record_key"),
    )
    partition_stats = key_stats.groupBy("partition_no").agg(
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        count("record_key").alias("distinct_keys"),
        F.min(sort_key).alias("top"),
    )
    top_key = when(
        col("top").isNotNull(), coalesce(decode_utf8(col("top.record_key")), lit(""))
    )
    return partition_stats.select(
        "partition_no",
        "records",
        (col("records") / avg("records").over(Window.partitionBy())).alias(
            "load_ratio"
        ),
        "value_bytes",
        "distinct_keys",
        top_key.alias("top_key"),
        coalesce(-col("top.minus"), lit(0)).alias("top_key_records"),
    )


def simulate_partition_counts(
    records: DataFrame, candidates: Sequence[int] = CANDIDATE_PARTITIONS
) -> DataFrame:
    """Simulate the distribution of records for each candidate number of topic `partitions`.

    Unkeyed records are assigned round-robin. `idle` counts empty partitions and `busiest` is the size of the largest.
    That partition is the bottleneck for parallel consumers, so `speedup` is total `records` divided by `busiest`.
    """
    key_counts = count_distinct_offsets(records, ["record_key"])
    scenarios = key_counts.withColumn("partitions", explode(lit(sorted({*candidates}))))
    has_key = col("record_key").isNotNull()
    key_partition = array(partition_for_key(col("record_key"), col("partitions")))
    target_partitions = when(has_key, key_partition).otherwise(
        expr("sequence(0, partitions - 1)")
    )
    assignments = scenarios.withColumn("place", explode(target_partitions))
    load = when(has_key, col("records")).otherwise(
        expr("(records + partitions - 1 - place) DIV partitions")
    )
    partition_loads = assignments.groupBy("partitions", "place").agg(
        F.sum(load).alias("load")
    )
    return partition_loads.groupBy("partitions").agg(
        F.sum("load").alias("records"),
        (col("partitions") - count_if(col("load") > 0)).alias("idle"),
        F.max("load").alias("busiest"),
        (F.sum("load") / F.max("load")).alias("speedup"),
    )


def find_partition_stalls(
    records: DataFrame, seconds: int = DEFAULT_WINDOW_CONFIG.disorder
) -> DataFrame:
    """Return each partition stall longer than `seconds`, with the number of `other_records` received during it.

    If `other_records` is 0, the whole topic stalled. A stall cannot fit inside one time bucket of length
    `seconds`, so only the first and last arrival of each bucket are compared.
    """
    buckets = records.groupBy(
        "partition_no", period_index("received_at", seconds).alias("period")
    ).agg(F.min("received_at").alias("stall_end"), F.max("received_at").alias("last"))
    stalls = with_preceding_aggregates(
        checkpoint_frame(buckets),
        ["partition_no"],
        col("period"),
        OFFSET_BLOCK_BITS,
        {"stall_start": (F.max, "last")},
    ).filter(col("stall_end") > add_seconds("stall_start", seconds))
    stall_cols = ["partition_no", "stall_start", "stall_end"]
    # Records during a stall = records received after its start - records received at or after its end.
    boundaries = stalls.selectExpr(
        *stall_cols,
        "stack(2, unix_micros(stall_start) + 1, 1, unix_micros(stall_end), -1) AS (position, sign)",
    )
    arrivals = records.select(
        *CLICK_RECORD_KEY, unix_micros("received_at").alias("position")
    )
    boundary_counts = with_remaining_record_counts(
        boundaries, arrivals, [], MICROS_BLOCK_BITS
    )
    return boundary_counts.groupBy(*stall_cols).agg(
        F.sum(col("sign") * col("records")).alias("other_records")
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each consumer group's lag in every partition of the topics it has committed offsets for.

    `unread` counts records rather than offsets, so offset gaps do not inflate it. If the group has no
    commit for a partition, `next_offset` is null and all of its records are unread.
    """
    partition_cols = ["topic", "partition_no"]
    latest_commits = get_latest_commits(commits)
    offset_bounds = records.groupBy(*partition_cols).agg(
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
    )
    consumer_positions = (
        latest_commits.select("consumer_group", "topic")
        .distinct()
        .join(offset_bounds, "topic")
        .join(latest_commits, ["consumer_group", *partition_cols], "left")
        .withColumn(
            "position", least(greatest("next_offset", "first_offset"), "end_offset")
        )
    )
    record_positions = records.withColumn("position", col("record_offset"))
    lag = with_remaining_record_counts(
        consumer_positions,
        record_positions,
        partition_cols,
        OFFSET_BLOCK_BITS,
        {"oldest_unread": (F.min, "record_ts")},
    )
    return lag.select(
        "consumer_group",
        *partition_cols,
        "next_offset",
        "end_offset",
        col("records").alias("unread"),
        "oldest_unread",
    )
