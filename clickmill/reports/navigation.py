"""Graph reports on the site, built from observed page-to-page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, monotonically_increasing_id, when

from clickmill.operators.graphs import compute_page_rank, compute_shortest_depths
from clickmill.operators.joins import materialize_table
from clickmill.operators.moves import is_move, moves
from clickmill.storage import checkpoint_frame


def rank_pages(requests: DataFrame) -> DataFrame:
    """Compute each page's `moves_in`, `moves_out` and PageRank `score`, ignoring self-loops."""
    transitions = moves(requests).filter(col("from_url") != col("to_url"))
    links = checkpoint_frame(
        transitions.groupBy("from_url", "to_url").agg(count("*").alias("moves"))
    )
    endpoints = links.selectExpr(
        "stack(2, to_url, moves, 0L, from_url, 0L, moves) AS (url, moves_in, moves_out)"
    )
    totals = endpoints.groupBy("url").agg(
        F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out")
    )
    # PageRank shuffles numeric node IDs instead of URLs. Materialize the pages to keep those IDs stable.
    pages = materialize_table(totals.withColumn("node", monotonically_increasing_id()))
    sources = pages.joinable.selectExpr(
        "url AS from_url", "node AS source", "moves_out"
    )
    targets = pages.joinable.selectExpr("url AS to_url", "node AS target")
    edges = links.join(sources, "from_url").join(targets, "to_url")
    scores = compute_page_rank(
        pages.frame, edges.selectExpr("source", "target", "moves / moves_out AS share")
    )
    return scores.join(pages.joinable, "node").select(
        "url", "moves_in", "moves_out", "score"
    )


def compute_click_depths(requests: DataFrame) -> DataFrame:
    """Compute the shortest path length from the most requested page to each page; null if unreachable."""
    source = when(is_move(), col("referrer")).alias("source")
    deduplicated = (
        requests.filter(col("url").isNotNull())
        .select("request_id", source, "url")
        .distinct()
    )
    request_counts = checkpoint_frame(
        deduplicated.groupBy("source", col("url").alias("target")).count()
    )
    endpoints = request_counts.selectExpr(
        "stack(2, target, count, source, 0L) AS (url, requests)"
    ).filter("url IS NOT NULL")
    totals = endpoints.groupBy("url").agg(F.sum("requests").alias("requests"))
    pages = materialize_table(totals.withColumn("node", monotonically_increasing_id()))
    edges = (
        request_counts.filter(col("source") != col("target"))
        .join(pages.joinable.selectExpr("url AS source", "node AS from_node"), "source")
        .join(pages.joinable.selectExpr("url AS target", "node AS to_node"), "target")
        .selectExpr("from_node AS source", "to_node AS target")
    )
    depths = compute_shortest_depths(
        edges, pages.frame.orderBy(desc("requests"), "url").limit(1)
    )
    return pages.frame.join(depths, "node", "left").select("url", "depth")
