"""Test mixing targets against hand-computed values, and the slot schedule against the golden-ratio sequence."""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from clickmill.llm.mixing import (
    GOLDEN_FRACTION,
    MixConfig,
    measure_documents,
    plan_mix,
    schedule_slots,
)
from clickmill.llm.plans import default_mix
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import frame, collect_sorted_rows

# In code point order, the sources have weights 1, 2, 3, 1 and 2, and they total 10,000 words. "b" is capped at 300,
# then the null source at 2,400, and the other three split the remaining 7,300 in the ratio 1 : 2 : 1.
SOURCE_SIZES = {"Z": 5000, "a": 2000, "b": 100, "é": 2100, None: 800}
TARGET_SIZES = {"Z": 1825, "a": 3650, "b": 300, "é": 1825, None: 2400}


def make_corpus_rows():
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 100)
    ]
    rows = [
        (seed, f" {generate_text(60, seed)}\n\n{generate_text(40, -seed)}\n", source)
        for seed, source in enumerate(sources)
    ]
    rows[1], rows[2] = rows[0], (None, *rows[2][1:])
    return [*rows, (500, None, "a"), (501, " ", None)]


def test_sources_meet_their_capped_targets(spark):
    report = (
        default_mix(documents(spark, make_corpus_rows(), clashing=True))
        .report()
        .collect()
    )
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in make_corpus_rows()
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_sizes
    assert {row.source: row.source_size for row in report} == SOURCE_SIZES
    assert {row.source: row.target for row in report} == pytest.approx(TARGET_SIZES)
    for source, target in TARGET_SIZES.items():
        source_rows = [row for row in report if row.source == source and row.size]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=3)
        # A document is only repeated once every other document in its source has been sampled as often.
        assert max(row.taken for row in source_rows) <= min(
            300, min(row.taken for row in source_rows) + 100
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, nothing_is_small):
    weights_df = frame(
        spark,
        "source string, weight int",
        [("Z", 1), ("a", 1), ("b", 0), ("é", None), ("absent", 5)],
    )

    def collect_mix_report(rows, seed):
        sizes_df = measure_documents(documents(spark, rows))
        return collect_sorted_rows(
            plan_mix(sizes_df, weights_df, MixConfig(budget=0.5, seed=seed)).report()
        )

    baseline = collect_mix_report(make_corpus_rows(), 0)
    assert (
        baseline
        == collect_mix_report(make_corpus_rows()[::-1], 0)
        != collect_mix_report(make_corpus_rows(), 1)
    )
    assert {row[5]: row[3] for row in baseline} == {
        "Z": 2500,
        "a": 2500,
        "b": 0,
        "é": 0,
        None: 0,
    }


def test_slots_follow_golden_ratio_sequence_and_every_prefix_approximates_weights(
    spark,
):
    targets = [500.0, 0.0, 30.0, 270.0, 200.0]
    sources_df = frame(
        spark, "source_key bigint, target double", list(enumerate(targets))
    )
    slots = collect_sorted_rows(
        schedule_slots(sources_df, 3000), "slot", "source_key", "block"
    )
    cumulative_shares = [total / 1000 for total in accumulate(targets)]
    slot_counts = Counter()
    expected = []
    for slot in range(3000):
        source = bisect_right(
            cumulative_shares, float((slot + 1) * GOLDEN_FRACTION % 1)
        )
        expected.append((slot, source, slot_counts[source]))
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[source_key] - (slot + 1) * target / 1000) < 4
            for source_key, target in enumerate(targets)
        )
    assert slots == expected


def test_slots_have_equal_word_counts_and_documents_match_report(spark):
    docs_df = documents(spark, make_corpus_rows(), clashing=True)
    weights_df = frame(
        spark, "source string, weight double", [("Z", 1.0), ("a", 1.5), ("é", 0.5)]
    )
    mix = plan_mix(
        measure_documents(docs_df), weights_df, MixConfig(block_words=64, min_slots=1)
    )
    offsets_by_slot = defaultdict(list)
    for slot, offset, n_words in collect_sorted_rows(
        mix.pieces, "slot", "slot_offset", "n_words"
    ):
        offsets_by_slot[slot] += range(offset, offset + n_words)
    # The targets of 3,333, 5,000 and 1,667 words yield 156 full blocks, plus partial blocks of 5, 8 and 3 words.
    assert sorted(offsets_by_slot.values()) == [
        list(range(n_words)) for n_words in (3, 5, 8, *[64] * 156)
    ]
    assert sorted(offsets_by_slot) == list(range(159))

    sampled_word_counts = Counter()
    texts_by_id = {row[0]: row[1] for row in make_corpus_rows()}
    mixed_df = mix.documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    for row in mixed_df.collect():
        assert texts_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        sampled_word_counts[row.doc_id] += len(split_words(row.text))
    assert sampled_word_counts == dict(
        mix.report().filter("taken > 0").groupBy("doc_id").sum("taken").collect()
    )


def test_sources_smaller_than_a_block_meet_their_targets(spark):
    targets = {
        "large": 50_000,
        "speck": 0.2,
        **{f"small {index}": 30 + 70 * index for index in range(20)},
    }
    rows = [
        (seed, generate_text(int(target) + 1, seed), source)
        for seed, (source, target) in enumerate(targets.items())
    ]
    docs_df = documents(spark, rows)
    weights_df = frame(
        spark,
        "source string, weight double",
        [(source, float(target)) for source, target in targets.items()],
    )
    budget = sum(targets.values()) / sum(len(split_words(text)) for _, text, _ in rows)
    mix = plan_mix(
        measure_documents(docs_df),
        weights_df,
        MixConfig(budget=budget, block_words=1024, min_slots=1),
    )
    expected = targets | {"speck": 1}
    assert dict(collect_sorted_rows(mix.report(), "source", "taken")) == expected
    assert {
        row.source: len(split_words(row.text))
        for row in mix.documents(docs_df).collect()
    } == expected


def test_input_without_words_produces_empty_mix(spark):
    assert default_mix(documents(spark, [])).report().collect() == []
    assert collect_sorted_rows(default_mix(documents(spark, [None])).report()) == [
        (0, 0, 0, 0.0, 0, "web", None)
    ]
