"""Tests for toxicity scoring: kernel correctness and held-out accuracy. The insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm.spans import find_spans
from clickmill.llm.subsequence_kernel import NystromMap
from clickmill.llm.toxicity import (
    ToxicityOptions,
    sample_labelled_sentences,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import index_by_id, documents, generate_text
from tests.support import frame, collect_sorted_rows

INSULTS = ["idiot", "stupid", "moron", "pathetic", "dummkopf"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_passage(seed, insult=""):
    return f"{generate_text(12, seed)}. {generate_text(5, -seed)} {insult} {generate_text(6, seed + 0.5)}.\n{generate_text(20, seed + 0.25)}."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_passage(doc_id, INSULTS[doc_id // 4 % 5] * (doc_id % 4 == 0)))
        for doc_id in range(1, 400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (4, 1),
        (8, 0),
        (None, 1),
        (900, None),
        (901, 1),
    ]
    docs = documents(
        spark,
        [*rows, rows[0], (900, "no label"), (901, None), (None, "no id")],
        clashing=True,
    )
    return train_toxicity(
        sample_labelled_sentences(docs, frame(spark, LABELS_SCHEMA, labels))
    )


def reference_kernel(left, right, decay):
    def featurize(string):
        weights, padded = Counter(), f"^{string}^"
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[i] for i in indices)] += decay ** (
                indices[2] - indices[0] - 2
            )
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    return sum(
        weight * featurize(right)[subsequence]
        for subsequence, weight in featurize(left).items()
    )


def test_kernel_matches_reference_and_svm_separates_classes():
    strings = ["idiot", "idxiot", "a", "banana", "ananas", "aaaaaaa"]
    encoded = pa.array([string.encode() for string in strings])
    feature_map = NystromMap(encoded, 0.6)
    expected = [
        [reference_kernel(left, right, 0.6) for right in strings] for left in strings
    ]
    assert feature_map.kernel(encoded) == pytest.approx(np.array(expected), abs=1e-5)
    labels = np.array([1, 1, -1, -1, 1, -1])
    assert (
        feature_map.fit(encoded, labels, np.full(6, 1e4)).margins(encoded) * labels
    ).min() == pytest.approx(1, abs=0.01)


def test_spans_join_fragments_and_cover_long_words():
    texts = pa.array(
        ["I.d.i.Ö.t 123", "x y", "z the stu pid", "", "abcdefghijklmnopqr"]
    )
    spans = find_spans(texts, pa.array([b"the", b"x", b"y", b"z"]))
    actual = [
        (text_index, word_index, spans.vocabulary[code].as_py().decode())
        for text_index, word_index, code in zip(*spans[:3])
    ]
    assert sorted(actual) == [
        *[(0, 0, "idiot"), (1, 0, "x"), (1, 0, "xy"), (1, 1, "y")],
        *[
            (2, 0, "z"),
            (2, 1, "the"),
            (2, 1, "thestu"),
            (2, 2, "stu"),
            (2, 2, "stupid"),
            (2, 3, "pid"),
        ],
        *[(4, 0, "abcdefghijkl"), (4, 0, "efghijklmnop"), (4, 0, "ghijklmnopqr")],
    ]


def test_classifies_held_out_documents(spark, model):
    texts = [
        make_passage(
            1000 + doc_id, random.Random(doc_id).choice(INSULTS) * (doc_id % 2)
        )
        for doc_id in range(200)
    ]
    scores = index_by_id(score_toxicity(documents(spark, texts), model))
    assert sum(row.predicted == doc_id % 2 for doc_id, row in scores.items()) >= 198
    assert {row.worst_word for doc_id, row in scores.items() if doc_id % 2} == {17}


def test_detects_obfuscated_insults(spark, model):
    variants = ["I.D.I.O.T", "i d i o t", "m-o-r-o-n", "stu pid", "mo*ron"]
    variants += ["stuupid", "idxiot", "pathhetic", "dümmkoppf"]
    scores = index_by_id(
        score_toxicity(
            documents(spark, [make_passage(2000, variant) for variant in variants]),
            model,
        )
    )
    assert [
        variant
        for doc_id, variant in enumerate(variants)
        if not scores[doc_id].predicted
    ] == []


def test_scores_edge_case_rows(spark, model):
    long_text = f"{generate_text(60_000, 1)} {' '.join(make_passage(seed, 'idiot moron') for seed in range(600))}"
    rows = [
        (1, None),
        (2, ""),
        (3, "123 ..."),
        (4, "x" * 100_000),
        (5, long_text),
        *[(6, "idiot idiot")] * 2,
        (None, "th"),
    ]
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, rows, clashing=True), model)
    )
    assert [(row[0], row[2]) for row in actual] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
        (6, 1),
        (6, 1),
    ]
    assert [row[3] for row in actual] == [0, None, None, None, 0, actual[5][3], 0, 0]
    assert all(0 <= row[1] <= 1 for row in actual)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_single_insult_at_end_of_long_text_increases_score(spark, model):
    scores = index_by_id(
        score_toxicity(
            documents(
                spark, [generate_text(50_000, 1), f"{generate_text(50_000, 1)} idiot"]
            ),
            model,
        )
    )
    assert scores[1].score > 10 * scores[0].score and scores[1].worst_word == 50_000


def test_sampling_respects_document_and_byte_limits(spark):
    docs = documents(spark, [make_passage(doc_id) for doc_id in range(60)])
    labels = frame(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(60)])
    assert (
        sample_labelled_sentences(docs, labels, ToxicityOptions(sample_docs=4)).count()
        == 2 * 4 * 3
    )
    sentences = sample_labelled_sentences(
        docs, labels, ToxicityOptions(sample_bytes=1000)
    ).collect()
    max_length = max(len(make_passage(doc_id)) for doc_id in range(60))
    assert 1900 < sum(len(row.sentence) for row in sentences) < 2 * (1000 + max_length)


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, predicted):
    docs = documents(spark, ["you idiot", "good morning"])
    model = train_toxicity(
        sample_labelled_sentences(docs, frame(spark, LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(
        score_toxicity(docs, model).select("score", "predicted").distinct(), "predicted"
    ) == [(predicted,)]
