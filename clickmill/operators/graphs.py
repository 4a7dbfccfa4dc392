"""Graph algorithms implemented as iterative joins. Periodic checkpoints limit recomputation after executor loss."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from clickmill.operators.joins import MaterializedTable, materialize_table
from clickmill.storage import cached, checkpoint_frame, checkpoint_with_metrics

DAMPING = 0.85
EDGES_PER_SHARD = 200_000

_STEPS_PER_CHECKPOINT = 4


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each `source` to the final `target` of its link chain and the number of `hops` to reach it.

    `links` must have at most one row per source. Both results are null for chains that reach a cycle.
    Uses pointer jumping: each iteration replaces a target with that target's target, so a chain of n links
    takes log2(n) iterations. Once an iteration resolves no more chains, all remaining ones lead to cycles.
    """
    sources = links.select(col("source").alias("target"), lit(False).alias("ended"))
    initial_chains = links.join(sources.hint("merge"), "target", "left").select(
        "source",
        "target",
        lit(1).cast("bigint").alias("hops"),
        col("ended").isNull().alias("ended"),
    )
    open_count = count_if(~col("ended"))
    chains, metrics = checkpoint_with_metrics(initial_chains, open=open_count)
    prev_open_count = None
    while metrics["open"] not in (0, prev_open_count):
        prev_open_count = metrics["open"]
        successors = chains.toDF("target", "next_target", "next_hops", "next_ended")
        extended = chains.filter(~col("ended")).join(successors.hint("merge"), "target")
        extended = extended.select(
            "source", "next_target", col("hops") + col("next_hops"), "next_ended"
        )
        chains, metrics = checkpoint_with_metrics(
            chains.filter("ended").union(extended), open=open_count
        )
    return chains.select(
        "source",
        *(when(col("ended"), col(name)).alias(name) for name in ("target", "hops")),
    )


def compute_shortest_depths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Compute the BFS `depth` of each numeric `node` reachable from `roots` via `edges` (`source`, `target`).

    Edges are partitioned once per batch of levels, materializing only each level's frontier. Edges into visited
    nodes are then pruned. The first levels, which contain most of a site's nodes, always use joins regardless of
    size, as do later levels while the frontier keeps growing. After that, once the remaining edges are measured
    as small, a single task completes the traversal, which avoids one job per level of the long tail.
    """
    frontier = materialize_table(
        roots.select("node").distinct().withColumn("depth", lit(0))
    )
    newly_visited, visited, in_tail = frontier, [], False
    while frontier.rows:
        remaining_edges = materialize_table(
            edges.join(
                newly_visited.joinable.selectExpr("node AS target"),
                "target",
                "left_anti",
            )
        )
        visited, edges = (
            _compact_tables([*visited, newly_visited]),
            remaining_edges.frame,
        )
        if in_tail and remaining_edges.is_small and frontier.is_small:
            return reduce(
                DataFrame.union,
                (table.frame for table in visited),
                _bfs_in_single_task(edges, frontier.frame),
            )
        with cached(
            _shard_edges(frontier.frame, edges.withColumn("share", lit(0.0)))
        ) as sharded_edges:
            newly_visited, frontier = _expand_frontier(sharded_edges, frontier)
        in_tail = frontier.rows * _STEPS_PER_CHECKPOINT <= newly_visited.rows
    return reduce(
        DataFrame.union, (table.frame for table in visited), newly_visited.frame
    )


def compute_page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score`, within relative `tolerance` of the converged value.

    `edges` has one row per pair of distinct nodes: `source`, `target` and the transition
    probability `share`. From a dangling node, the random walk always teleports.

    Each iteration is x <- teleport + damping * P'x. If no rank changes by more than e * teleport, every
    rank is within a factor of 1 +- e of the fixed point, so the stopping criterion guarantees the error bound.
    Setting `teleport` to the mass lost per iteration does not change the normalized result, but
    converges in about a third of the iterations.
    """
    with cached(_shard_edges(nodes, edges)) as sharded_edges:
        ranks = sharded_edges.filter(col("source") == col("target")).select(
            "source", "shards", lit(1.0).alias("rank")
        )
        ranks, teleport = checkpoint_frame(ranks), 1 - damping
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                ranks = _page_rank_step(ranks, sharded_edges, damping, teleport)
            ranks, metrics = checkpoint_with_metrics(
                ranks,
                mass=F.sum("rank"),
                drift=avg("change"),
                worst=F.max(F.abs("change")),
            )
            if (metrics["worst"] or 0) <= teleport * tolerance / (2 + tolerance):
                return ranks.select(
                    col("source").alias("node"),
                    (col("rank") / metrics["mass"]).alias("score"),
                )
            teleport -= metrics["drift"]


def _expand_frontier(
    sharded_edges: DataFrame, frontier: MaterializedTable
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return the nodes in the next few BFS levels and the new frontier. No edge may lead to an earlier level."""
    hubs = materialize_table(
        sharded_edges.filter("shards > 1")
        .selectExpr("source AS node", "shards")
        .distinct()
    )
    levels = [frontier]
    while frontier.rows and len(levels) <= _STEPS_PER_CHECKPOINT:
        replicated = frontier.frame.join(hubs.joinable, "node", "left")
        replicated = replicated.selectExpr(
            "node AS source",
            "depth",
            "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard",
        )
        neighbors = sharded_edges.join(
            frontier.narrowed(replicated).joinable, ["source", "shard"]
        )
        neighbors = neighbors.selectExpr(
            "target AS node", "depth + 1 AS depth"
        ).distinct()
        frontier = materialize_table(
            neighbors.join(_union_tables(levels).joinable, "node", "left_anti")
        )
        levels.append(frontier)
    return materialize_table(_union_tables(levels[1:]).frame), frontier


def _union_tables(tables: list[MaterializedTable]) -> MaterializedTable:
    df = reduce(DataFrame.union, (table.frame for table in tables))
    return MaterializedTable(
        df,
        sum(table.rows for table in tables),
        sum(table.size_bytes for table in tables),
    )


def _compact_tables(tables: list[MaterializedTable]) -> list[MaterializedTable]:
    """Merge trailing tables until each has over twice the rows of the next, limiting table count and rewrites."""
    while len(tables) > 1 and tables[-2].rows <= 2 * tables[-1].rows:
        tables = [*tables[:-2], materialize_table(_union_tables(tables[-2:]).frame)]
    return tables


def _bfs_in_single_task(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the depths of all nodes beyond the frontier. Inputs must be small, with no edges to visited nodes."""

    def run_bfs(table: pa.Table) -> pa.Table:
        adjacency, depths = defaultdict(list), {}
        for source, node, depth in zip(
            *(table[name].to_pylist() for name in ("source", "node", "depth"))
        ):
            if source is None:
                depths[node] = depth
            else:
                adjacency[source].append(node)
        queue, frontier_size = list(depths), len(depths)
        for source in queue:
            for node in adjacency[source]:
                if node not in depths:
                    depths[node] = depths[source] + 1
                    queue.append(node)
        return pa.table(
            [queue, list(depths.values())],
            schema=table.select(["node", "depth"]).schema,
        )[frontier_size:]

    combined = frontier.unionByName(
        edges.selectExpr("source", "target AS node"), allowMissingColumns=True
    )
    return combined.groupBy(lit("all")).applyInArrow(run_bfs, frontier.schema)


def _shard_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Repartition and sort edges once for all iterations, splitting high-degree nodes' edges into `shards`.

    Each node also gets a zero-weight self-loop, which keeps it in every iteration's result.
    """
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
    )
    all_edges = checkpoint_frame(self_loops.unionByName(edges))
    shard_counts = all_edges.groupBy("source").agg(
        ceil(count("*") / EDGES_PER_SHARD).alias("shards")
    )
    hubs = materialize_table(shard_counts.filter(col("shards") > 1))
    return (
        all_edges.join(hubs.joinable, "source", "left")
        .withColumn("shards", coalesce("shards", lit(1)))
        .withColumn("shard", pmod(xxhash64("target"), col("shards")))
        .repartition("source", "shard")
        .sortWithinPartitions("source", "shard")
    )


def _page_rank_step(
    ranks: DataFrame, sharded_edges: DataFrame, damping: float, teleport: float
) -> DataFrame:
    replicated = ranks.selectExpr(
        "source", "rank", "explode(sequence(0, shards - 1)) AS shard"
    )
    contributions = sharded_edges.join(
        replicated.hint("merge"), ["source", "shard"]
    ).groupBy("target")
    new_ranks = contributions.agg(
        (teleport + damping * expr("sum(rank * share)")).alias("rank"),
        expr("max(if(source = target, rank, NULL)) AS rank_before"),
        expr("max(if(source = target, shards, NULL)) AS shards"),
    )
    return new_ranks.selectExpr(
        "target AS source", "shards", "rank", "rank - rank_before AS change"
    )
