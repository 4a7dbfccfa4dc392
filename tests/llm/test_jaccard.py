"""Test the Jaccard join against brute force, and its Bayesian pruning against the Beta integral."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import jaccard
from clickmill.llm.components import connected_components, local_component_roots
from clickmill.llm.crowds import prefix_shingles, rare_shingle_buckets
from clickmill.llm.jaccard import drop_near_duplicates, jaccard_join
from clickmill.llm.minhash import (
    SimilarityConfig,
    prune_candidates,
    hash_shingles,
    compute_signatures,
)
from tests.llm.corpus import documents, replace_random_words, generate_text, split_words
from tests.support import frame, sort_rows, collect_sorted_rows


def brute_force_jaccard_join(rows, threshold=0.8, width=5):
    doc_words = [split_words(text) for _, text in rows]
    shingle_starts = [
        range(max(len(words) - width + 1, bool(words))) for words in doc_words
    ]
    shingles = [
        {tuple(words[start : start + width]) for start in starts}
        for words, starts in zip(doc_words, shingle_starts)
    ]
    link_counts = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (
            shingles[left]
            and len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= threshold
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_ids = [
        min(
            (rows[member][0] for member in cluster if rows[member][0] is not None),
            default=None,
        )
        for cluster in clusters
    ]
    return sort_rows(
        (row[0], cluster_id, n_links)
        for row, cluster_id, n_links in zip(rows, cluster_ids, link_counts)
    )


def make_edge_case_rows():
    base_text = generate_text(150, 1)
    passage = generate_text(60, 2)
    long_text = generate_text(40_000, 3)
    chain_words = generate_text(400, 4).split()
    texts = [
        *(replace_random_words(base_text, seed % 5, seed) for seed in range(90)),
        *(f"{passage} {generate_text(5 + seed, 100 + seed)}" for seed in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -8)),
        # Threshold boundary: the second text has exactly 80% of the first one's shingles, and the third has one fewer.
        *(" ".join(generate_text(104, 5).split()[:length]) for length in (104, 84, 83)),
        *(
            long_text,
            replace_random_words(long_text, 300, 1),
            replace_random_words(long_text, 1500, 2),
        ),
        *(
            None,
            None,
            "",
            " \n",
            "two words",
            "two\twords\n",
            "Two words",
            "two words more",
            "a " * 9,
            "a " * 30,
        ),
        *(generate_text(70, 200 + seed) for seed in range(20)),
    ]
    duplicate_row = (1000, generate_text(50, 6))
    same_id_rows = [(1001, generate_text(50, 7)), (1001, generate_text(50, 8))]
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, base_text),
        (None, generate_text(50, 9)),
        (-5, long_text),
    ]


@pytest.mark.parametrize("block_texts", [512, 8])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    rows = make_edge_case_rows()
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows, clashing=True), block_texts=block_texts)
    ) == brute_force_jaccard_join(rows)


def test_custom_threshold_matches_brute_force_without_broadcast(
    spark, nothing_is_small
):
    rows = make_edge_case_rows()[60:160]
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows), SimilarityConfig(3, 0.6), 16)
    ) == brute_force_jaccard_join(rows, 0.6, 3)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    first_text = generate_text(200, 1)
    second_text = generate_text(200, 2)
    unique_text = generate_text(200, 3)
    rows = [
        (5, first_text),
        (3, replace_random_words(first_text, 1, 0)),
        (None, first_text),
        (7, second_text),
        (7, second_text),
        (7, unique_text),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_dense_clusters_match_brute_force_without_link_counts(spark):
    rows = make_edge_case_rows()
    retained_ids = collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows), block_texts=8), "doc_id"
    )
    assert retained_ids == sort_rows(
        [
            *{(cluster_id,) for _, cluster_id, _ in brute_force_jaccard_join(rows)},
            (1001,),
        ]
    )


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "jaccard_matrix", None)
    rows = [
        f"{generate_text(100, 1)} page {page} {generate_text(100, 2)}"
        for page in range(3000)
    ]
    assert collect_sorted_rows(jaccard_join(documents(spark, rows))) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]


def test_texts_sharing_long_passage_match_brute_force(spark):
    passage = generate_text(80, 1)
    suffixes = [generate_text(24 + seed % 9, 10 + seed) for seed in range(60)]
    texts = [
        f"{passage} {variant}"
        for suffix in suffixes
        for variant in (suffix, replace_random_words(suffix, 2, len(suffix)))
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *(f"{passage} {generate_text(length, length)}" for length in range(25)),
            ]
        )
    )
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows), block_texts=4)
    ) == brute_force_jaccard_join(rows)


def test_only_texts_dominated_by_common_shingles_are_dense(spark):
    shingles_by_node = {
        node: [*range(7), *range(100 + 3 * node, 103 + 3 * node)] for node in range(6)
    }
    shingles_by_node |= {
        6: [*range(8), 100, 101],
        7: [*range(8), 200],
        8: [*range(7), 201],
    }
    prefixes_df = prefix_shingles(
        frame(spark, "node bigint, own array<bigint>", shingles_by_node.items()), 0.8, 4
    )
    assert collect_sorted_rows(prefixes_df.filter("is_dense"), "node") == [(8,)]
    assert collect_sorted_rows(rare_shingle_buckets(prefixes_df), "node") == [
        (0,),
        (6,),
        (6,),
        (7,),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("agreeing", [10, 20, 26, 32])
def test_posterior_matches_beta_tail_probability(agreeing):
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**agreeing * (1 - grid) ** (32 - agreeing)
    assert SimilarityConfig().posterior(32)[agreeing] == pytest.approx(
        density[grid > 0.8].sum() / density.sum(), rel=1e-4
    )


def test_pruning_drops_dissimilar_pairs_at_first_step_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    texts = [generate_text(500, seed) for seed in range(200)]
    similar_texts, dissimilar_texts = (
        [replace_random_words(text, n_edits, 0) for text in texts]
        for n_edits in (11, 120)
    )
    signatures = compute_signatures(
        *hash_shingles(pa.array(texts + similar_texts + dissimilar_texts), 5),
        config.n_values,
    )
    indices = np.arange(200)
    min_matches = config.least_agreeing()
    assert (signatures[:200] == signatures[200:400]).mean() == pytest.approx(
        0.81, abs=0.03
    )
    assert (
        len(prune_candidates(signatures, indices, indices + 200, min_matches)[0]) == 200
    )
    assert (
        len(
            prune_candidates(
                signatures[:, :32], indices, indices + 400, min_matches[:1]
            )[0]
        )
        <= 2
    )
    assert (
        len(prune_candidates(signatures, indices, indices + 400, min_matches)[0]) == 0
    )


def test_connected_components_handles_long_shuffled_path(spark):
    path = np.random.default_rng(0).permutation(60)
    edges = [*zip(path.tolist(), path[1:].tolist()), (71, 70), (70, 71), (80, 80)]
    components_df = connected_components(
        frame(spark, "one bigint, other bigint", edges)
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(60)),
        (70, 70),
        (71, 70),
    ]
    assert local_component_roots(61, path[:-1], path[1:]).tolist() == [0] * 60 + [60]
