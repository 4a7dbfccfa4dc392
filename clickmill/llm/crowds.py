"""Two exact pruning techniques that avoid all-pairs comparison in oversized LSH buckets.

A bucket becomes oversized through many near-duplicates of one text, or boilerplate shared by many distinct texts.

Near-duplicates. For any shingle set C, texts A and B share at least |A & C| + |B & C| - |C| shingles, and they
match at Jaccard threshold t if they share t / (1 + t) * (|A| + |B|). So all texts with
|A & C| >= t / (1 + t) * |A| + |C| / 2 match each other. They form a core, at the cost of one comparison each.
The best choice of C is the set of shingles found in the majority of the group.

Prefix filtering. With shingles sorted from rare to common, two matching texts share a shingle within the first
1 - t fraction of each (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). A text whose prefix has
only rare shingles is therefore compared only with the few texts containing them, however common its boilerplate is.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.batches import counts_to_offsets, map_values
from clickmill.llm.documents import ROW_KEY, row_key, sanitized_text
from clickmill.llm.minhash import SimilarityConfig, hash_shingles
from clickmill.operators.joins import materialize_table
from clickmill.operators.ordered import top_k
from clickmill.storage import checkpoint_frame

_NUM_VOTERS = 5

# Safety margin on the bounds, so that floating-point rounding never prunes a pair that needs comparing.
_EPSILON = 1e-6


def build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's `node`, group id (`crowd`), `centrality` and distinct shingles (`own`).

    `candidates` holds the `node`, `ROW_KEY`, `buckets` and `home` of each text in an oversized bucket. Texts are
    grouped by the most central member of their `home` bucket, i.e. the one with the highest total bucket load.
    """
    centrality = aggregate("buckets.load", lit(0.0), lambda acc, load: acc + load)
    candidates = candidates.withColumn("centrality", centrality)
    bucket_members = candidates.select("node", "centrality", inline("buckets")).filter(
        "load > 1"
    )
    leader = F.max(struct("centrality", "node"))["node"]
    leaders = materialize_table(
        bucket_members.groupBy(col("bucket").alias("home")).agg(leader.alias("crowd"))
    )
    members = materialize_table(
        candidates.join(leaders.joinable, "home").select(
            "node", "crowd", "centrality", *ROW_KEY
        )
    )
    texts = (
        docs.select(*row_key(), "text")
        .join(members.joinable, ROW_KEY)
        .dropDuplicates(["node"])
    )
    shingles = map_values(
        partial(_shingle_lists, similarity.shingle_words),
        "array<bigint>",
        sanitized_text(),
    )
    return checkpoint_frame(
        texts.select(
            "node", "crowd", "centrality", array_distinct(shingles).alias("own")
        )
    )


def find_cores(
    shingle_sets: DataFrame, threshold: float, require_clique: bool
) -> DataFrame:
    """Return each `node` that belongs to a `core`. With `require_clique`, every pair in a core is a match.

    Otherwise a core is only guaranteed to be connected: it contains the texts that match the most central one.
    """
    n_voters = _NUM_VOTERS if require_clique else 1
    voters = top_k(
        shingle_sets, ["crowd"], [desc("centrality"), desc("node")], n_voters
    )
    votes = (
        voters.select("crowd", explode("own").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    consensus = (
        votes.filter(2 * col("count") > n_voters)
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("agreed"))
    )
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = (
        overlap_ratio * size("own")
        + (0.5 if require_clique else overlap_ratio) * size("agreed")
        + _EPSILON
    )
    members = shingle_sets.join(checkpoint_frame(consensus), "crowd").filter(
        size(array_intersect("own", "agreed")) >= min_overlap
    )
    return members.selectExpr("node", "crowd AS core")


def prefix_shingles(
    shingle_sets: DataFrame, threshold: float, max_doc_freq: int
) -> DataFrame:
    """Return each `node`'s shared but `rare` prefix shingles. `is_dense` flags prefixes that include common ones."""
    exploded = shingle_sets.select(
        "node", size("own").alias("size"), explode("own").alias("shingle")
    )
    doc_freqs = materialize_table(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    rare = collect_list(when(col("count") <= max_doc_freq, struct("count", "shingle")))
    # Shingles unique to a text sort first and use up part of its prefix, so only the remaining slots are counted.
    n_slots = greatest(
        count("*") - ceil(col("size") * threshold - _EPSILON) + 1, lit(0)
    ).cast("int")
    shared_by_node = exploded.join(doc_freqs.joinable, "shingle").groupBy(
        "node", "size"
    )
    return shared_by_node.agg(
        F.slice(sort_array(rare), 1, n_slots)["shingle"].alias("rare"),
        (n_slots > size(rare)).alias("is_dense"),
    )


def rare_shingle_buckets(prefixes: DataFrame) -> DataFrame:
    """Return (`node`, `bucket`) rows, with one bucket per distinct set of texts sharing a rare prefix shingle."""
    by_shingle = prefixes.select("node", explode("rare").alias("shingle")).groupBy(
        "shingle"
    )
    posting_lists = by_shingle.agg(
        sort_array(collect_list("node")).alias("nodes")
    ).filter(size("nodes") > 1)
    buckets = posting_lists.select(
        "nodes", xxhash64("nodes").alias("bucket")
    ).distinct()
    return buckets.select(explode("nodes").alias("node"), "bucket")


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    hashes, counts = hash_shingles(texts, width)
    return pa.ListArray.from_arrays(counts_to_offsets(counts), hashes.view("int64"))
