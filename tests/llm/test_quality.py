"""Tests for the quality rules: counts against a reference implementation, and the compression bands."""

import base64
import random
import string
from collections import Counter

import numpy as np

from clickmill.llm.quality import (
    QualityRules,
    _count_repeated_words,
    assess_quality,
    filter_quality,
)
from tests.llm.corpus import (
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    vocabulary,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_noise_text(n_words, seed):
    # These base64 strings resemble secret keys but are just random bytes.
    rng = random.Random(seed)
    return " ".join(
        base64.b64encode(rng.randbytes(18)).decode() for _ in range(n_words)
    )


def test_counts_match_reference_implementation(spark):
    repeated_text = generate_text(25, 1)
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "a a a",
            "a a a a",
            "a b c a b c d",
            "é ü 😀\x1c\x85 #*|<>",
        ),
        "x\nx\n \n \nx\r\n\nx",
        *(
            generate_text(49, 2),
            generate_text(50, 3),
            f"{repeated_text} {generate_text(50, 4)} {repeated_text}",
            f"{repeated_text} {generate_text(49, 4)} {repeated_text}",
        ),
        *(
            generate_text(300, seed, ["a", "b", "c", "d\n", "\ne", "$"])
            for seed in range(5)
        ),
        generate_text(500_000, 5),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_sorted_rows(
        assess_quality(documents(spark, rows, clashing=True)), *columns
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )


def test_trigram_keys_do_not_overflow_with_large_vocabulary():
    assert (
        _count_repeated_words(np.array([0, 1, 2, 2**20, 1, 2, 7, 0, 1, 2]), 2**22) == 6
    )


def test_bands_reject_repetition_and_noise_but_keep_prose_of_any_length(spark):
    templated_text = " ".join(f"item{i} costs nothing{i}" for i in range(900))
    expected_faults = {
        **{
            generate_text(n_words, n_words): None for n_words in (50, 200, 3000, 60_000)
        },
        templated_text: "repetitive",
        generate_noise_text(60, 1): "incompressible",
        generate_noise_text(4000, 2): "incompressible",
        f"{generate_text(1500, 3)} {generate_noise_text(330, 4)}": "incompressible_chunks",
        f"{generate_text(1500, 5)} {'=' * 7000}": "repetitive_chunks",
        f"{generate_text(3000, 6)} {generate_noise_text(100, 7)}": None,
    }
    results = index_by_id(assess_quality(documents(spark, list(expected_faults))))
    assert [results[doc_id].fault for doc_id in range(len(expected_faults))] == list(
        expected_faults.values()
    )
    assert all(
        row.kept == (row.fault is None) and not row.base_failed
        for row in results.values()
    )


def generate_varied_length_texts(n_texts):
    return [
        generate_text(round(200 * 20 ** (seed / n_texts)), seed)
        for seed in range(n_texts)
    ]


def test_learned_bands_reject_padding_and_random_words(spark):
    # Both junk texts are synthetic test data.
    rng = random.Random(0)
    clean_texts = generate_varied_length_texts(500)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2000)
    )
    docs = documents(
        spark, [generate_text(600, 1000).replace(" ", "$$$ "), gibberish, *clean_texts]
    )
    assert collect_sorted_rows(
        assess_quality(docs).filter("NOT kept"), "doc_id", "fault"
    ) == [
        (0, "repetitive"),
        (1, "incompressible"),
    ]
    assert collect_sorted_rows(filter_quality(docs), "doc_id") == [
        (doc_id,) for doc_id in range(2, 502)
    ]


def test_non_latin_scripts_and_near_duplicates_cause_no_false_rejections(spark):
    def transliterate(first_letter, texts):
        return [
            text.translate(
                {ord("a") + offset: ord(first_letter) + offset for offset in range(25)}
            )
            for text in texts
        ]

    texts = [
        *generate_varied_length_texts(500),
        *transliterate("а", generate_varied_length_texts(100)),
        *transliterate("α", generate_varied_length_texts(3)),
    ]
    base_text = generate_text(600, 1000, vocabulary(300))
    results = index_by_id(
        assess_quality(
            documents(
                spark,
                [
                    *texts,
                    *(replace_random_words(base_text, 2, seed) for seed in range(600)),
                ],
            )
        )
    )
    assert [doc_id for doc_id in range(len(texts)) if not results[doc_id].kept] == []


def test_band_limits_are_interpolated_by_length():
    assert QualityRules(bands=((100, 0.5, 0.9), (10_000, 0.3, 0.7))).band(1000) == (
        0.4,
        0.8,
    )


def test_filter_preserves_columns_and_passing_rows(spark):
    clean_text = generate_text(80, 1)
    docs = documents(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, None),
            (3, "spam " * 99),
        ],
        clashing=True,
    )
    assert filter_quality(docs).columns == docs.columns
    assert collect_sorted_rows(filter_quality(docs)) == collect_sorted_rows(
        docs.filter(docs.text == clean_text)
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
