"""N-gram Jaccard self-join using Bayesian pruning of MinHash candidates followed by exact verification.

1. Deduplicate documents with identical word sequences into distinct texts.
2. Bucket the texts by MinHash LSH band. A text's largest bucket is its primary bucket (`home`).
3. Reduce oversized buckets with two exact methods (see `crowds`): mutually similar texts form a core (a clique),
   and texts that only share a passage are matched on their rare shingles. Primary buckets and cores are split
   into blocks of bounded size.
4. Prune candidate pairs using only their signatures: within each small bucket and, for the dense remainder of
   an oversized bucket, within each pair of blocks that co-occur in it.
5. Fetch text only for the surviving pairs. Each pair is verified once, in the tile for its two blocks.
6. Emit link counts and spanning trees per tile instead of pairs, and merge the trees into clusters.

No task holds more than two blocks, and pairs are never materialized as rows. Only the dense remainder, whose
pairs may fall on either side of the threshold, takes quadratic work, which tiling distributes across executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from clickmill.llm.batches import (
    counts_to_offsets,
    group_bounds,
    map_groups,
    map_values,
    pack_binary,
    concat_ranges,
    split_by_weight,
    unpack_binary,
)
from clickmill.llm.components import connected_components, local_component_roots
from clickmill.llm.crowds import (
    find_cores,
    prefix_shingles,
    rare_shingle_buckets,
    build_shingle_sets,
)
from clickmill.llm.documents import (
    ROW_KEY,
    min_id_row,
    matches_row_key,
    with_row_key,
    row_key,
    sanitized_text,
)
from clickmill.llm.minhash import (
    HASHES_PER_BAND,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    jaccard_matrix,
    prune_candidates,
    hash_shingles,
    compute_signatures,
)
from clickmill.operators.joins import materialize_table
from clickmill.storage import checkpoint_frame, checkpoint_with_metrics

BLOCK_TEXTS = 512

# Blocks hold fewer texts when the texts are long: about this many shingles count as one text.
_SHINGLES_PER_TEXT = 1024
_PAIRS_AT_ONCE = 1 << 16
_NO_CORE = -1
_WORDS_KEY = ["words_high", "words_low"]
_SKETCH = "words_high bigint, words_low bigint, n_shingles bigint, signature binary"
_TEXT = ["node", *ROW_KEY, "copies", "block"]
_TILE = ["tile", "side", "band", "signature", "core", *_TEXT]
_VISIT = ", ".join(f"{name} bigint" for name in [*_TEXT, "other_block"])
_LINKS = "node bigint, root bigint, n_links bigint"

# A tile is either a self-join of its texts or a cross join of its first and second blocks.
_AMONG, _FIRST, _SECOND = range(3)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for each row of `docs`. Other input columns are ignored.

    Two rows are linked if the Jaccard similarity of their word shingle sets is at least the threshold.
    `n_links` counts the other rows that a row is linked to, including exact duplicates and repeated rows.
    `class_id` is the minimum id in the row's connected component.

    Words are not normalized and texts are not truncated. A text shorter than the shingle size is a single
    shingle. Null texts and texts without words have no links. Rows with null ids are included, but `class_id` is
    null only if the cluster has no other id. `block_texts` controls task size and does not affect the result.
    """
    return _cluster_documents(docs, similarity, block_texts, count_links=True).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the row with the minimum id from each `jaccard_join` cluster, with all its columns.

    Ties on id are broken by a hash of the text. Rows with the same id and text are deduplicated to one.
    """
    representative_keys = (
        _cluster_documents(docs, similarity, block_texts, count_links=False)
        .filter("is_first")
        .select(*ROW_KEY)
        .distinct()
    )
    return (
        with_row_key(docs)
        .dropDuplicates(ROW_KEY)
        .join(representative_keys, ROW_KEY)
        .select("document.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int, count_links: bool
) -> DataFrame:
    sketch = map_values(
        partial(_compute_sketches, similarity), _SKETCH, sanitized_text()
    ).alias("sketch")
    rows = checkpoint_frame(
        docs.select("doc_id", *row_key(), sketch).select("doc_id", *ROW_KEY, "sketch.*")
    )
    texts = checkpoint_frame(
        rows.filter("n_shingles > 0")
        .groupBy(*_WORDS_KEY, "n_shingles", "signature")
        .agg(min_id_row().alias("first"), count("*").alias("copies"))
        .select(
            *_WORDS_KEY, "signature", "first.*", "copies", _block_fraction(block_texts)
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates, metrics = checkpoint_with_metrics(
        _with_lsh_buckets(texts, similarity), crowded=count_if("is_crowded")
    )
    if metrics["crowded"]:
        shingle_sets = build_shingle_sets(
            docs, candidates.filter("is_crowded"), similarity
        )
        prefixes = prefix_shingles(shingle_sets, similarity.threshold, block_texts)
        blocked_texts = _assign_blocks(
            candidates,
            find_cores(shingle_sets, similarity.threshold, count_links),
            prefixes,
        )
        by_rare_shingles = blocked_texts.join(
            rare_shingle_buckets(blocked_texts), "node"
        ).withColumn("band", lit(0))
        tiles = (
            _band_tiles(blocked_texts)
            .union(_bucket_tiles(by_rare_shingles))
            .union(_block_tiles(blocked_texts.filter("is_dense")))
        )
    else:
        blocked_texts = candidates.withColumns(
            {"core": lit(_NO_CORE), "block": col("home")}
        )
        tiles = _band_tiles(blocked_texts)
    tile_assignments = map_groups(
        tiles, "tile", partial(_prune_tiles, similarity), _VISIT, "side"
    ).distinct()
    links = checkpoint_frame(
        _verify_candidates(docs, tile_assignments, similarity).union(
            _core_links(blocked_texts)
        )
    )
    return _assign_classes(rows, texts, links)


def _block_fraction(block_texts: int) -> Column:
    """Return the fraction of a block's capacity that a text uses."""
    return (
        greatest(lit(1.0), col("n_shingles") / _SHINGLES_PER_TEXT) / block_texts
    ).alias("own_load")


def _with_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that share an LSH bucket with another text, with `buckets` as (load, bucket, band) structs."""
    band_bytes = HASHES_PER_BAND * SIGNATURE_DTYPE.itemsize
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = texts.withColumn(
        "band", explode(lit(list(range(similarity.n_values // HASHES_PER_BAND))))
    )
    members = members.select("node", "band", "own_load", bucket.alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("own_load").alias("load")
    )
    members = members.join(
        materialize_table(bucket_sizes.filter("size > 1").drop("size")).joinable,
        "bucket",
    )
    buckets = members.groupBy("node").agg(
        collect_list(struct("load", "bucket", "band")).alias("buckets")
    )
    primary_bucket = array_max("buckets")
    return texts.join(buckets, "node").withColumns(
        {"home": primary_bucket["bucket"], "is_crowded": primary_bucket["load"] > 1}
    )


def _assign_blocks(
    candidates: DataFrame, cores: DataFrame, prefixes: DataFrame
) -> DataFrame:
    keyed_texts = candidates.join(cores, "node", "left").join(prefixes, "node", "left")
    keyed_texts = keyed_texts.withColumn(
        "home", xxhash64(coalesce("core", "home"), "is_dense")
    )
    keyed_texts = checkpoint_frame(keyed_texts.fillna(_NO_CORE, "core"))
    block_counts = (
        keyed_texts.filter("is_crowded")
        .groupBy("home")
        .agg(ceil(F.sum("own_load")).alias("n_blocks"))
    )
    block = xxhash64("home", pmod("words_low", col("n_blocks")))
    return keyed_texts.join(
        materialize_table(block_counts).joinable, "home", "left"
    ).withColumn("block", block)


def _band_tiles(blocked_texts: DataFrame) -> DataFrame:
    return _bucket_tiles(
        blocked_texts.select("*", inline("buckets")).filter("load <= 1")
    )


def _bucket_tiles(members: DataFrame) -> DataFrame:
    return members.withColumns({"tile": col("bucket"), "side": lit(_AMONG)}).select(
        *_TILE
    )


def _block_tiles(blocked_texts: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks that share an oversized bucket, unless they belong to the same core."""
    bucket_blocks = blocked_texts.select("block", "core", inline("buckets")).filter(
        "load > 1"
    )
    bucket_blocks = checkpoint_frame(
        bucket_blocks.select("bucket", "core", "block").distinct()
    )
    other_blocks = bucket_blocks.toDF("bucket", "other_core", "other_block")
    block_pairs = (
        bucket_blocks.join(other_blocks.drop("other_block").distinct(), "bucket")
        .filter((col("core") != col("other_core")) | (col("core") == _NO_CORE))
        .join(other_blocks, ["bucket", "other_core"])
    )
    tiles = blocked_texts.join(
        materialize_table(
            block_pairs.select("block", "other_block").distinct()
        ).joinable,
        "block",
    )
    return tiles.withColumns({**_block_pair_tile_columns(), "band": lit(0)}).select(
        *_TILE
    )


def _verify_candidates(
    docs: DataFrame, tile_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates exactly and return each linked text's spanning tree `root` and link count per tile."""
    materialized = materialize_table(tile_assignments)
    candidate_texts = (
        docs.select(*row_key(), "text")
        .join(materialized.joinable, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
    )
    tiles = candidate_texts.join(materialized.frame.hint("merge"), ROW_KEY).withColumns(
        _block_pair_tile_columns()
    )
    tiles = tiles.select(
        "tile", "side", "node", "copies", sanitized_text().alias("text")
    )
    return map_groups(tiles, "tile", partial(_verify_tiles, similarity), _LINKS, "side")


def _core_links(blocked_texts: DataFrame) -> DataFrame:
    members = blocked_texts.filter(col("core") != _NO_CORE)
    cores = members.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return members.join(materialize_table(cores).joinable, "core").selectExpr(
        "node", "root", "rows - copies AS n_links"
    )


def _assign_classes(rows: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    linked_nodes = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = linked_nodes.join(
        connected_components(links.select("node", "root")), "node"
    )
    duplicates = texts.join(linked_nodes, "node", "left").filter(
        "copies > 1 OR n_links > 0"
    )
    duplicates = duplicates.withColumns(
        {
            "component": coalesce("component", "node"),
            "n_links": expr("coalesce(n_links, 0) + copies - 1"),
        }
    )
    duplicates = materialize_table(
        duplicates.select(*_WORDS_KEY, "doc_id", *ROW_KEY, "component", "n_links")
    )
    representatives = duplicates.summarised(
        duplicates.frame.groupBy("component").agg(min_id_row().alias("first"))
    )
    clusters = duplicates.frame.drop("doc_id", *ROW_KEY).join(
        representatives.joinable, "component"
    )
    return rows.join(duplicates.narrowed(clusters).joinable, _WORDS_KEY, "left").select(
        "doc_id",
        *ROW_KEY,
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (isnull("first") | matches_row_key("first")).alias("is_first"),
    )


def _block_pair_tile_columns() -> dict[str, Column]:
    block = col("block")
    other_block = col("other_block")
    side = (
        when(block == other_block, _AMONG)
        .when(block < other_block, _FIRST)
        .otherwise(_SECOND)
    )
    return {
        "tile": xxhash64(least(block, other_block), greatest(block, other_block)),
        "side": side,
    }


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hashes, counts = hash_shingles(texts, similarity.shingle_words)
    digests = b"".join(
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(counts_to_offsets(counts))
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    signatures = compute_signatures(hashes, counts, similarity.n_values)
    binary_signatures = unpack_binary(
        signatures.ravel(), np.arange(len(texts) + 1) * similarity.n_values
    )
    return pa.StructArray.from_arrays(
        [high, low, counts, binary_signatures], [*_WORDS_KEY, "n_shingles", "signature"]
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tiles' candidate pairs as (left, right) row indices, in bounded chunks ordered by left index."""
    bounds = group_bounds(tiles["tile"].to_numpy())
    side = tiles["side"].to_numpy()
    row_indices = np.arange(len(side))
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    n_second = np.repeat(np.add.reduceat(side == _SECOND, bounds[:-1]), np.diff(bounds))
    n_pairs = np.select(
        [side == _AMONG, side == _FIRST], [tile_end - row_indices - 1, n_second]
    )
    for chunk in split_by_weight(n_pairs, _PAIRS_AT_ONCE):
        yield np.repeat(row_indices[chunk], n_pairs[chunk]), concat_ranges(
            tile_end[chunk] - n_pairs[chunk], n_pairs[chunk]
        )


def _prune_tiles(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    signatures = (
        pack_binary(tiles["signature"])[0].view(SIGNATURE_DTYPE).reshape(len(tiles), -1)
    )
    band = tiles["band"].to_numpy()
    min_matches = similarity.least_agreeing()
    band_keys = signatures.view(np.uint64).T.copy()
    block_ids, block_idx = np.unique(tiles["block"].to_numpy(), return_inverse=True)
    core, assignments = tiles["core"].to_numpy(), []
    for left, right in _iter_candidate_pairs(tiles):
        needs_check = (core[left] != core[right]) | (core[left] == _NO_CORE)
        left = left[needs_check]
        right = right[needs_check]
        # Process a pair that shares several buckets only in the first matching band.
        for earlier_band, keys in enumerate(band_keys[: band[left].max(initial=0)]):
            unseen = np.flatnonzero(
                (keys[left] != keys[right]) | (band[left] <= earlier_band)
            )
            left, right = left[unseen], right[unseen]
        left, right = prune_candidates(signatures, left, right, min_matches)
        assignments.append(
            pc.unique(
                np.r_[
                    left * len(block_ids) + block_idx[right],
                    right * len(block_ids) + block_idx[left],
                ]
            )
        )
    row_idx, other_block_idx = np.divmod(
        pc.unique(pa.concat_arrays(assignments)).to_numpy(), len(block_ids)
    )
    yield tiles.select(_TEXT).take(row_idx).append_column(
        "other_block", pa.array(block_ids[other_block_idx])
    )


def _verify_tiles(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    bounds = group_bounds(batch["tile"].to_numpy())
    for chunk in split_by_weight(
        np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), bounds[:-1]),
        1 << 20,
    ):
        tiles = batch[bounds[chunk.start] : bounds[chunk.stop]]
        yield _summarise_links(tiles, *_find_similar_pairs(similarity, tiles))


def _find_similar_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hash_shingles(tiles["text"], similarity.shingle_words)
    signatures = compute_signatures(hashes, counts, similarity.n_values)
    min_matches = similarity.least_agreeing()
    left, right = np.hstack(
        [
            prune_candidates(signatures, left, right, min_matches)
            for left, right in _iter_candidate_pairs(tiles)
        ]
    )
    jaccard = np.zeros(len(left))
    bounds = group_bounds(tiles["tile"].to_numpy())
    shingle_bounds = counts_to_offsets(counts)
    for (start, stop), (pair_start, pair_stop) in zip(
        pairwise(bounds), pairwise(np.searchsorted(left, bounds))
    ):
        intersections, sizes = jaccard_matrix(
            hashes[shingle_bounds[start] : shingle_bounds[stop]], counts[start:stop]
        )
        i = left[pair_start:pair_stop] - start
        j = right[pair_start:pair_stop] - start
        jaccard[pair_start:pair_stop] = intersections[i, j] / (
            sizes[i] + sizes[j] - intersections[i, j]
        )
    is_similar = jaccard >= similarity.threshold
    return left[is_similar], right[is_similar]


def _summarise_links(
    tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    node = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    n_links = np.zeros_like(copies)
    roots = local_component_roots(len(node), left, right)
    min_node = node.copy()
    np.add.at(n_links, np.r_[left, right], copies[np.r_[right, left]])
    np.minimum.at(min_node, roots, node)
    return pa.record_batch(
        {"node": node, "root": min_node[roots], "n_links": n_links}
    ).filter(n_links > 0)
