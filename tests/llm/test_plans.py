"""Tests for the predefined plans and the corpus pipeline, on recorded data and edge cases."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickmill.llm import plans
from clickmill.llm.bpe import decode_tokens
from clickmill.llm.quality import assess_quality, learn_bands
from clickmill.llm.toxicity import (
    sample_labelled_sentences,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import index_by_id, documents, replace_random_words, generate_text
from tests.llm.test_jaccard import brute_force_jaccard_join
from tests.llm.test_neighbours import brute_force_neighbours
from tests.support import collect_sorted_rows


def column(data_dir, table_name, column_name, key="doc_id"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key)
    return dict(zip(table[key].to_pylist(), table[column_name].to_pylist()))


def test_near_duplicates_match_brute_force_join(spark, tiny_data):
    texts = column(tiny_data, "documents", "text")
    assert collect_sorted_rows(
        plans.near_duplicate_classes(spark, tiny_data)
    ) == brute_force_jaccard_join(list(texts.items()))


def test_compression_bands_do_not_reject_high_quality_documents(spark, small_data):
    results = index_by_id(plans.compression_bands(spark, small_data))
    quality = column(small_data, "labels", "quality")
    assert {
        quality[doc_id]
        for doc_id in quality
        if results[doc_id].fault and results[doc_id].n_words >= 50
    } == {0}


def test_bands_learned_from_unlabelled_documents_reject_junk_and_keep_clean_text(
    spark, large_data
):
    docs, labels = (
        plans.read_corpus_table(spark, large_data, name)
        for name in ("documents", "labels")
    )
    assessed_df = assess_quality(
        docs.join(labels, "doc_id"),
        bands=learn_bands(docs.join(labels, "doc_id", "left_anti")),
    )
    confusion = Counter(
        collect_sorted_rows(
            assessed_df.filter("NOT base_failed").join(labels, "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion[0, False] > confusion[0, True]
        and confusion[1, True] >= 199 * confusion[1, False]
    )


def test_nearest_neighbours_meet_recall_target(spark, large_data):
    vectors = np.array(
        list(column(large_data, "embeddings", "embedding", "vec_id").values())
    )
    expected = {
        (row[0], *row[2:])
        for row in brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    }
    actual = collect_sorted_rows(
        plans.nearest_neighbours(spark, large_data), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_recurrent_model_outperforms_unigram_on_held_out_documents(spark, small_data):
    rows = plans.recurrent_lm_scores(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_licence_scan_detects_licences_without_false_positives(spark, small_data):
    markers = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU Gen",
        "MIT": "MIT Lic",
        "proprietary": "All rights",
    }
    texts = column(small_data, "documents", "text")
    expected = [
        (doc_id, [family for family, marker in markers.items() if marker in text])
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(plans.licence_scan(spark, small_data), "doc_id", "families")
        == expected
    )


def test_bpe_round_trip_is_lossless(spark, tiny_data):
    texts = column(tiny_data, "documents", "text")
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            plans.bpe_round_trip(spark, tiny_data), "doc_id", "decoded_sha256"
        )
        == expected
    )


def test_toxicity_meets_recall_and_precision_targets_on_held_out_documents(
    spark, large_data
):
    scores = index_by_id(plans.toxicity_scores(spark, large_data))
    labels = column(large_data, "labels", "toxic")
    confusion = Counter(
        (label, scores[doc_id].predicted)
        for doc_id, label in labels.items()
        if scores[doc_id].held_out
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 19 * confusion[0, 1]
    )


def test_detects_toxic_passage_regardless_of_clean_prefix_length(spark, large_data):
    docs, labels = (
        plans.read_corpus_table(spark, large_data, name)
        for name in ("documents", "labels")
    )
    model = train_toxicity(sample_labelled_sentences(docs, labels))
    # The insults are synthetic test data.
    clean_text = "The weather is fine and the garden is green. "
    suffixes = ["", "You stupid idiot.", "Good morning, idiot."]
    texts = [
        clean_text * repeats + suffix
        for repeats in (1, 100, 10_000)
        for suffix in suffixes
    ]
    scores = index_by_id(score_toxicity(documents(spark, texts), model))
    assert [scores[doc_id].predicted for doc_id in range(9)] == [0, 1, 1] * 3
    assert scores[7].score >= scores[1].score


def test_pipeline_applies_every_stage(spark, folder):
    clean_texts = {doc_id: generate_text(100, doc_id) for doc_id in range(12)}
    rows = [
        (doc_id, f"{text}\nPage {doc_id} of our site", "ab"[doc_id >= 8])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (20, replace_random_words(clean_texts[1], 1, 0), "a"),
        (None, clean_texts[2], None),
    ]
    rows += [(21, None, None), (22, "", "a"), (23, "buy now " * 99, "b")]
    documents(spark, rows, clashing=True).write.parquet(f"{folder}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, folder)
    decoded_rows = decode_tokens(encoded_df, plans.default_tokenizer()).collect()
    assert all(clean_texts[row.doc_id].startswith(row.text) for row in decoded_rows)
    # The remaining 1,200 words are split 1:2 between sources a and b, so each document in b is sampled twice.
    word_counts = {
        source: sum(
            len(row.text.split()) for row in decoded_rows if row.source == source
        )
        for source in "ab"
    }
    assert word_counts == pytest.approx({"a": 400, "b": 800}, abs=2)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (None, None, None), (1, "", "a")]]
)
def test_every_stage_handles_empty_input_and_null_or_empty_text(spark, rows):
    docs = documents(spark, rows, clashing=True)
    results = [stage(spark, docs, "") for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert [len(result.collect()) for result in results] == (
        [0, 3, 2, 0, 3] if rows else [0] * 5
    )
