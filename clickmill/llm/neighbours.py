"""Approximate maximum inner product search over balanced posting lists (Chen et al., "SPANN", 2021).

Vectors are augmented with one coordinate so that they all have the same norm, which reduces maximum inner product
search to nearest neighbour search. Centroids are fitted on a bounded sample and kept in an in-memory graph. Each
vector is assigned to its nearest posting list and, if it is near a boundary, replicated to neighbouring lists.
A query probes the lists whose centroid distance is within a given ratio of the distance to its nearest few
centroids. That ratio is tuned against measured recall.

Posting lists are concatenated and partitioned into equal-sized cells, which are the units of work. To handle skew,
an oversized list (such as that of a heavily duplicated vector) spans several cells, and the queries of a hot cell
are split into salted sub-partitions (`lane`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    hypot,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    transform,
    xxhash64,
)

from clickmill.llm.batches import (
    counts_to_offsets,
    group_bounds,
    parent_indices,
    concat_ranges,
    split_by_weight,
)
from clickmill.llm.centroid_graph import CentroidGraph, build_graph
from clickmill.llm.documents import sample_rows
from clickmill.operators.joins import materialize_table
from clickmill.storage import checkpoint_frame

TARGET_RECALL = 0.97
TUNING_QUERIES = 256

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_HITS_SCHEMA = "query_id bigint, hits array<struct<farness: double, vec_id: bigint>>"
_BEAM, _LEAST_LISTS = 16, 8
_POINTS_PER_BATCH = 512
_SCORES_PER_BATCH = 1 << 21
_MERGE_SHARDS = 256
_TUNING_STEPS = 10


@dataclass(frozen=True)
class IndexOptions:
    """Configuration for building the index.

    Centroids are fitted on at most `sample_rows` vectors, with one centroid per `list_rows` sampled vectors.
    Each vector is assigned to up to `replicas` lists within `replica_ratio` times its nearest centroid distance.
    Each task scans about `cell_rows` postings against a similar number of queries.
    """

    sample_rows: int = 131_072
    list_rows: int = 32
    replicas: int = 4
    replica_ratio: float = 1.1
    cell_rows: int = 16_384


class Router(NamedTuple):
    """Routes queries to posting lists using the centroid graph, list offsets and non-replica vector counts.

    A query's norm does not affect its neighbours, but it does affect its nearest centroids. Queries are rescaled
    to the mean vector norm (`usual_length`), so that wide clusters of high-norm vectors rank ahead of narrow
    clusters of low-norm vectors.
    """

    graph: CentroidGraph
    usual_length: float
    bounds: np.ndarray
    n_own: np.ndarray
    cell_rows: int

    def select(self, queries: pa.Array, k: int, ratio: float) -> np.ndarray:
        """Return a boolean mask of the posting lists to probe for each query.

        The nearest few lists are always included, extended as needed to cover `k` other vectors. `ratio` is
        relative to the furthest of those few. If it were relative to the single nearest, a query that coincides
        with a centroid would probe almost no other lists.
        """
        points = _to_matrix(queries, self.graph.centroids.shape[1] - 2)
        points /= np.abs(points).max(
            axis=1, keepdims=True, initial=np.finfo(float).tiny
        )
        points *= self.usual_length / np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), 1
        )
        points = np.c_[points, np.zeros((len(points), 2))].astype(np.float32)
        nearest, distances = self.graph.nearest(points, _BEAM)
        has_enough_candidates = np.cumsum(self.n_own[nearest], axis=1) > k
        has_enough_candidates[:, : _LEAST_LISTS - 1] = False
        min_radius = np.where(has_enough_candidates, distances, np.inf).min(axis=1) * (
            1 + 1e-5
        )
        reference_distance = distances[:, :_LEAST_LISTS].max(axis=1, initial=1e-6)
        return self.graph.within(
            points, nearest, np.maximum(min_radius, ratio * reference_distance)
        )


@dataclass(frozen=True)
class PostingIndex:
    """An index with `vec_id`, `embedding` and assigned `lists` for each valid vector. `router` is None if empty."""

    entries: DataFrame
    router: Router | None


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def build_index(
    embeddings: DataFrame, options: IndexOptions = IndexOptions()
) -> PostingIndex:
    """Index the rows that pass `filter_valid_vectors`. Shorter vectors are zero-padded; other columns are ignored."""
    vectors = filter_valid_vectors(embeddings)
    norm = aggregate("embedding", lit(0.0), lambda acc, value: hypot(acc, value))
    n_rows, dimensions, max_norm = vectors.agg(
        count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    if not n_rows:
        return PostingIndex(vectors, None)
    bucket = pmod(xxhash64("vec_id", "embedding"), lit(n_rows))
    sample = (
        vectors.filter(bucket < 2 * options.sample_rows)
        .orderBy(bucket, "vec_id")
        .limit(options.sample_rows)
        .toArrow()
    )
    sample = sample if len(sample) else vectors.limit(1).toArrow()
    points = np.vstack(
        [
            _lift_to_unit_sphere(batch["embedding"], dimensions, max_norm)
            for batch in _parts(sample.to_batches())
        ]
    )
    graph = build_graph(points, -(-len(points) // options.list_rows))

    assign_lists = partial(_assign_posting_lists, graph, max_norm, options)
    entries = _with_salt(
        vectors.mapInArrow(assign_lists, f"{vectors.schema.toDDL()}, lists array<int>")
    )
    sizes = np.zeros((2, len(graph.centroids)), np.int64)
    by_list = entries.select(
        "vec_id", posexplode("lists").alias("place", "list")
    ).groupBy("list")
    for list_id, *counts in by_list.agg(
        count("*"), expr("count(DISTINCT if(place = 0, vec_id, NULL))")
    ).collect():
        sizes[:, list_id] = counts
    mean_norm = float(np.linalg.norm(points[:, :-1], axis=1).mean())
    router = Router(
        _with_spread_coordinate(graph),
        mean_norm,
        counts_to_offsets(sizes[0]),
        sizes[1],
        options.cell_rows,
    )
    return PostingIndex(entries, router)


def search(
    index: PostingIndex, queries: DataFrame, k: int, ratio: float | None = None
) -> DataFrame:
    """Return the approximate top `k` neighbours of each valid query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id.
    A query's own id is excluded. Results are deduplicated by id, keeping the best score. If there are fewer than
    `k` candidates, all are returned. If `ratio` is omitted, it is chosen by `tune_ratio`.
    """
    queries = filter_valid_vectors(queries)
    router = index.router
    if router is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    route = partial(
        _route_queries, router, k, ratio or tune_ratio(index, queries, k)[0]
    )
    probes = _with_salt(
        queries.mapInArrow(
            route, f"{queries.schema.toDDL()}, cell bigint, lists array<int>"
        )
    )
    lane_counts = materialize_table(
        probes.groupBy("cell").agg(ceil(count("*") / router.cell_rows).alias("lanes"))
    )
    probes = probes.join(lane_counts.joinable, "cell").withColumn(
        "lane", pmod("lot", col("lanes"))
    )

    # Safe to broadcast: this table has one row per centroid, so it is bounded by the sample size.
    list_ranges = {
        "list": np.arange(len(router.n_own)),
        "start": router.bounds[:-1],
        "size": np.diff(router.bounds),
    }
    postings = (
        index.entries.withColumn("list", explode("lists"))
        .join(
            broadcast(queries.sparkSession.createDataFrame(pa.table(list_ranges))),
            "list",
        )
        .selectExpr(
            "vec_id",
            "embedding",
            "list",
            f"(start + pmod(lot, size)) DIV {router.cell_rows} AS cell",
        )
        .join(lane_counts.joinable.toDF("cell", "n_lanes"), "cell")
        .selectExpr(
            "vec_id",
            "embedding",
            "list",
            "cell",
            "explode(sequence(0, n_lanes - 1)) AS lane",
        )
    )
    cogrouped = postings.groupBy("cell", "lane").cogroup(probes.groupBy("cell", "lane"))
    return _merge_top_k(
        cogrouped.applyInArrow(
            lambda postings, probes: _scan_postings(k, postings, probes), _HITS_SCHEMA
        ),
        k,
    )


def exact_search(index: PostingIndex, queries: pa.Table, k: int) -> DataFrame:
    """Compute the ground truth for `search` on a small set of valid queries with a batched brute-force scan."""
    probes = queries.append_column(
        "lists", pa.array([[0]] * len(queries), pa.list_(pa.int32()))
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _scan_postings(k, pa.table(batch), probes).to_batches()

    return _merge_top_k(
        index.entries.select("vec_id", "embedding", lit(0).alias("list")).mapInArrow(
            scan, _HITS_SCHEMA
        ),
        k,
    )


def tune_ratio(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    target: float = TARGET_RECALL,
    n_queries: int = TUNING_QUERIES,
) -> tuple[float, float]:
    """Return the smallest distance ratio that meets `target` recall on `n_queries` sampled queries, and its recall."""
    sample = sample_rows(
        filter_valid_vectors(queries), xxhash64("vec_id", "embedding"), n_queries
    ).toArrow()
    sample = sample.take(np.unique(sample["vec_id"].to_numpy(), return_index=True)[1])
    if index.router is None or not len(sample):
        return np.inf, 1.0
    ground_truth = index.entries.join(
        broadcast(exact_search(index, sample, k)), "vec_id"
    ).groupBy("query_id", "vec_id")
    ground_truth = ground_truth.agg(F.min("lists").alias("lists")).toArrow()
    if not len(ground_truth):
        return np.inf, 1.0
    n_lists = pc.list_value_length(ground_truth["lists"]).to_numpy()
    query_indices = np.repeat(
        np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        ),
        n_lists,
    )
    list_ids = pc.list_flatten(ground_truth["lists"]).to_numpy()

    # Binary search on the reciprocal of the ratio, which ranges from 0 (probe all lists) to 1 (probe the fewest).
    best, low, high = (np.inf, 1.0), 0.0, 1.0
    for _ in range(_TUNING_STEPS):
        mid = (low + high) / 2
        selected = index.router.select(sample["embedding"], k, 1 / mid)
        recall = float(
            np.logical_or.reduceat(
                selected[query_indices, list_ids], counts_to_offsets(n_lists)[:-1]
            ).mean()
        )
        if recall >= target:
            best, low = (1 / mid, recall), mid
        else:
            high = mid
    return best


def _with_spread_coordinate(graph: CentroidGraph) -> CentroidGraph:
    """Append a coordinate to each centroid that accounts for the spread of its posting list.

    The squared distance to a list becomes the average of the squared distance to its centroid and the mean squared
    distance to its vectors. Lifted vectors lie on the unit sphere, so a wider list has a centroid closer to the
    origin, and hence closer to every query. By centroid distance alone, a tight list (such as that of a heavily
    duplicated vector) would always rank last.
    """
    spread = np.maximum(1 - np.einsum("ij,ij->i", graph.centroids, graph.centroids), 0)
    return graph._replace(centroids=np.c_[graph.centroids, np.sqrt(spread / 2)])


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a per-row salt column (`lot`) and checkpoint it, so that even duplicate rows are spread across tasks."""
    return checkpoint_frame(
        df.withColumn("lot", xxhash64(monotonically_increasing_id()))
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge each query's hits into its top `k`, in two stages so that group size does not grow with the cell count."""
    hits = hits.withColumn("shard", pmod(xxhash64("hits"), lit(_MERGE_SHARDS)))
    top_ids = F.slice(array_distinct("hits.vec_id"), 1, k)
    top_hits = transform(
        top_ids, lambda vec_id: col("hits")[array_position("hits.vec_id", vec_id) - 1]
    )
    for group_keys in (["query_id", "shard"], ["query_id"]):
        merged = hits.groupBy(*group_keys).agg(
            sort_array(flatten(collect_list("hits"))).alias("hits")
        )
        hits = merged.withColumn("hits", top_hits)
    exploded = hits.select("query_id", posexplode("hits").alias("place", "hit"))
    return exploded.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.farness AS score"
    )


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _POINTS_PER_BATCH):
            yield batch[start : start + _POINTS_PER_BATCH]


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _lift_to_unit_sphere(
    vectors: pa.Array, dimensions: int, longest: float
) -> np.ndarray:
    points = _to_matrix(vectors, dimensions) / longest
    residual = 1 - np.einsum("ij,ij->i", points, points)
    return np.c_[points, np.sqrt(np.maximum(residual, 0))].astype(np.float32)


def _assign_posting_lists(
    graph: CentroidGraph,
    longest: float,
    options: IndexOptions,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        points = _lift_to_unit_sphere(
            batch["embedding"], graph.centroids.shape[1] - 1, longest
        )
        list_ids, distances = graph.nearest(points, max(_BEAM, options.replicas))
        is_assigned = distances <= options.replica_ratio * distances[:, :1]
        is_assigned[:, options.replicas :] = False
        assignments = pa.ListArray.from_arrays(
            counts_to_offsets(is_assigned.sum(axis=1)),
            list_ids[is_assigned].astype(np.int32),
        )
        yield batch.append_column("lists", assignments)


def _route_queries(
    router: Router, k: int, ratio: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, cell) pair where the cell overlaps a posting list selected for the query."""
    first_cell = router.bounds[:-1] // router.cell_rows
    n_cells = ((router.bounds[1:] - 1) // router.cell_rows - first_cell + 1) * (
        np.diff(router.bounds) > 0
    )
    for batch in _parts(batches):
        selected = router.select(batch["embedding"], k, ratio)
        for query_slice in split_by_weight(selected @ n_cells, 1 << 16):
            query_indices, list_ids = np.nonzero(selected[query_slice])
            cell_ids = concat_ranges(first_cell[list_ids], n_cells[list_ids])
            query_indices = np.repeat(query_indices, n_cells[list_ids])
            list_ids = np.repeat(list_ids, n_cells[list_ids])
            offsets = group_bounds(cell_ids * len(batch) + query_indices)
            probes = (
                batch[query_slice]
                .take(query_indices[offsets[:-1]])
                .append_column("cell", pa.array(cell_ids[offsets[:-1]]))
            )
            yield probes.append_column(
                "lists", pa.ListArray.from_arrays(offsets, list_ids.astype(np.int32))
            )


def _scan_postings(k: int, postings: pa.Table, probes: pa.Table) -> pa.Table:
    """Return the top `k` hits for each probe from its selected posting lists."""
    postings = postings.sort_by("list")
    dimensions = pc.max(pc.list_value_length(postings["embedding"])).as_py() or 1
    vectors = _to_matrix(postings["embedding"], dimensions)
    ids = postings["vec_id"].to_numpy()
    queries = _to_matrix(probes["embedding"], dimensions)
    query_ids = probes["vec_id"].to_numpy()
    # Matrix multiplication rounding varies by position, so keep near ties and rescore them in a fixed summation order.
    tolerance = (
        4
        * dimensions
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max(initial=0)
    )
    n_candidates = (k + 1) * np.unique(ids, return_counts=True)[1].max(initial=1)

    results = []
    for query_idx, rows, approx_scores in _approximate_scores(
        vectors, postings["list"].to_numpy(), queries, probes["lists"]
    ):
        if len(rows) > n_candidates:
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -n_candidates)[-n_candidates]
                - tolerance[query_idx]
            ]
        rows = rows[ids[rows] != query_ids[query_idx]]
        neg_scores = -np.cumsum(vectors[rows] * queries[query_idx], axis=1)[:, -1]
        order = np.lexsort((ids[rows], neg_scores))
        order = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        results.append((neg_scores[order], ids[rows[order]]))
    columns = [
        np.concatenate(column) for column in zip((np.zeros(0), ids[:0]), *results)
    ]
    hits = pa.StructArray.from_arrays(columns, ["farness", "vec_id"])
    offsets = counts_to_offsets([len(neg_scores) for neg_scores, _ in results])
    return pa.table(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _approximate_scores(
    vectors: np.ndarray,
    vector_lists: np.ndarray,
    queries: np.ndarray,
    query_lists: pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's index, candidate rows and scores, using one matrix multiplication per posting list."""
    n_lists = pc.list_value_length(query_lists).to_numpy()
    list_ids = pc.list_flatten(query_lists).to_numpy()
    starts = np.searchsorted(vector_lists, list_ids)
    sizes = np.searchsorted(vector_lists, list_ids, side="right") - starts
    query_indices = parent_indices(n_lists)
    query_offsets = counts_to_offsets(n_lists)
    score_offsets = counts_to_offsets(sizes)
    for query_slice in split_by_weight(
        np.diff(score_offsets[query_offsets]), _SCORES_PER_BATCH
    ):
        first = query_offsets[query_slice.start]
        last = query_offsets[query_slice.stop]
        scores = np.empty(score_offsets[last] - score_offsets[first])
        by_list = first + np.argsort(list_ids[first:last], kind="stable")
        for low, high in pairwise(group_bounds(list_ids[by_list])):
            probe_indices = by_list[low:high]
            start = starts[by_list[low]]
            size = sizes[by_list[low]]
            block = (
                queries[query_indices[probe_indices]] @ vectors[start : start + size].T
            )
            scores[
                (score_offsets[probe_indices] - score_offsets[first])[:, None]
                + np.arange(size)
            ] = block
        for query_idx in range(query_slice.start, query_slice.stop):
            low = query_offsets[query_idx]
            high = query_offsets[query_idx + 1]
            query_scores = scores[
                score_offsets[low]
                - score_offsets[first] : score_offsets[high]
                - score_offsets[first]
            ]
            yield query_idx, concat_ranges(
                starts[low:high], sizes[low:high]
            ), query_scores
