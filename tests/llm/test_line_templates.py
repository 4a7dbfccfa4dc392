"""Test line deduplication against a reference implementation of the template tree and on handwritten boilerplate."""

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from clickmill.llm.line_templates import (
    TemplateTree,
    dedup_lines,
    drop_recurring_lines,
    find_recurring_lines,
)
from clickmill.llm.plans import BOILERPLATE_TREE
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from clickmill.storage import get_shared_folder
from tests.llm.corpus import (
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

NAMES = "ada bo cy dee eli fay gus".split()


def reference_recurring_lines(rows, tree):
    lines = []
    for doc_id, text in rows:
        for line_no, line in enumerate((text or "").split("\n")):
            masked = [
                "<*>" if re.search(r"[0-9]|[^@]@[^@]|://", word) else word
                for word in split_words(line)
            ]
            if masked:
                lines.append(
                    (
                        (doc_id, text),
                        line_no,
                        (len(masked), *masked[: tree.depth]),
                        masked,
                        split_words(line),
                    )
                )
    token_counts = Counter(
        (leaf, *indexed_token)
        for _, _, leaf, masked, _ in lines
        for indexed_token in enumerate(masked)
    )
    occurrences_by_template = defaultdict(list)
    for document, line_no, leaf, masked, words in lines:
        counts = [
            token_counts[(leaf, *indexed_token)] for indexed_token in enumerate(masked)
        ]
        suffix_counts = sorted(counts[tree.depth :], reverse=True)
        min_count = (
            suffix_counts[math.ceil(len(suffix_counts) * tree.similarity) - 1]
            if suffix_counts
            else 0
        )
        template_tokens = [
            token if count >= min_count else "<*>"
            for token, count in zip(masked, counts)
        ]
        occurrences_by_template[
            " ".join(words if set(masked) == {"<*>"} else template_tokens)
        ].append((document, line_no))
    doc_counts = {
        template: len({document for document, _ in occurrences})
        for template, occurrences in occurrences_by_template.items()
    }
    return sort_rows(
        (doc_id, line_no, template, doc_counts[template])
        for template, occurrences in occurrences_by_template.items()
        for (doc_id, _), line_no in occurrences
        if doc_counts[template] >= tree.min_docs
    )


@pytest.mark.parametrize("leaf_bytes", [1 << 20, 0])
@pytest.mark.parametrize(
    "tree", [TemplateTree(), TemplateTree(depth=1, similarity=0.7, min_docs=2)]
)
def test_small_and_large_leaf_paths_match_reference(spark, tree, leaf_bytes):
    rng = random.Random(0)
    tokens = ["a", "b", "é", "7", "x1", "<*>", "m@n", "\tc", "d\r", "", " "]
    weights = [8, 4, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    lines = [
        " ".join(rng.choices(tokens, weights, k=rng.randrange(7))) for _ in range(1350)
    ]
    texts = ["\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (2, texts[3]),
        (200, None),
        (201, ""),
    ]
    result_df = find_recurring_lines(
        documents(spark, rows, clashing=True), tree, leaf_bytes
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "line_no", "template", "n_docs"
    ) == reference_recurring_lines(rows, tree)


def test_detects_boilerplate_with_variable_fields(spark):
    bodies = [
        f"{generate_text(40, index)}\n\n{index} {index * 7}"
        for index in range(len(NAMES))
    ]
    texts = [
        f"Posted by {name} on 2025-04-0{index} in the news\n{body}\nSee https://example.com/{name}"
        + "\nOnly four pages say this" * (index < 4)
        for index, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    long_text = "\n".join(generate_text(30, 100 + index) for index in range(3000))
    docs_df = documents(
        spark,
        [*texts, None, "", "same line\n" * 9, f"{long_text}\nSee ftp://example.org"],
    )
    assert {row.template for row in find_recurring_lines(docs_df).collect()} == {
        "Posted by <*> on <*> in the news",
        "See <*>",
    }
    rows_by_id = index_by_id(dedup_lines(docs_df))
    assert tuple(rows_by_id[0]) == (
        0,
        f"{bodies[0]}\nOnly four pages say this",
        6,
        [0, 4],
    )
    assert [rows_by_id[doc_id].text for doc_id in range(6, 11)] == [
        bodies[6],
        None,
        "",
        "same line\n" * 9,
        long_text,
    ]


def test_keeps_original_of_duplicated_text_and_removes_boilerplate(spark):
    duplicated_text = f"{generate_text(40, 1)}\n{generate_text(40, 2)}"
    unique_texts = [generate_text(30, 10 + index) for index in range(5)]
    rows = [
        (doc_id, f"Accept all cookies\n{text}")
        for doc_id, text in enumerate(unique_texts)
    ]
    rows += [
        (10, duplicated_text),
        (10, duplicated_text),
        *((11 + index, duplicated_text) for index in range(4)),
        (None, duplicated_text),
    ]
    docs_df = documents(
        spark,
        [*rows, (20, replace_random_words(duplicated_text, 1, 0)), (21, None)],
        clashing=True,
    )
    deduped_df = drop_recurring_lines(docs_df, TemplateTree(spare_originals=True))
    assert deduped_df.columns == docs_df.columns
    expected = [
        *enumerate(unique_texts),
        (10, duplicated_text),
        (10, duplicated_text),
        (21, None),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text or "")) for doc_id, text in expected
    ]


def test_keeps_original_of_duplicated_text_shorter_than_its_boilerplate(spark):
    footer = generate_text(90, 1)
    duplicated_text = generate_text(20, 2)
    texts = [f"{generate_text(200, 10 + index)}\n{footer}" for index in range(2)] + [
        f"{duplicated_text}\n{footer}"
    ] * 5
    deduped_df = drop_recurring_lines(
        documents(spark, texts), TemplateTree(spare_originals=True)
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, generate_text(200, 10)),
        (1, generate_text(200, 11)),
        (2, duplicated_text),
    ]


@pytest.mark.parametrize("leaf_bytes", [1 << 20, 0])
def test_keeps_first_occurrence_of_long_line_shared_by_two_to_four_documents(
    spark, leaf_bytes
):
    text_prefix = generate_text(49, 3)
    numeric_prefix = "Sales were 1 2 3 4 5 6 and"
    lines = [
        *[generate_text(50, 1)] * 2,
        *[generate_text(50, 2)] * 4,
        f"{text_prefix} one",
        f"{text_prefix} other",
    ]
    lines += [
        f"{numeric_prefix} 7",
        f"{numeric_prefix} 7",
        f"{numeric_prefix} 8",
        "Thank you",
        "Thank you",
    ]
    unique_texts = [generate_text(200, 10 + index) for index in range(len(lines))]
    docs_df = documents(
        spark, [f"{text}\n{line}" for text, line in zip(unique_texts, lines)]
    )
    expected = [
        (doc_id, text if doc_id in (1, 3, 4, 5, 7, 9) else f"{text}\n{line}")
        for doc_id, (text, line) in enumerate(zip(unique_texts, lines))
    ]
    assert (
        collect_sorted_rows(
            dedup_lines(docs_df, BOILERPLATE_TREE, leaf_bytes), "doc_id", "text"
        )
        == expected
    )


def test_drop_recurring_lines_removes_second_copy_of_long_line(spark):
    texts = [f"{generate_text(200, seed)}\n{generate_text(50, 9)}" for seed in range(2)]
    deduped_df = drop_recurring_lines(documents(spark, texts), BOILERPLATE_TREE)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, generate_text(200, 1)),
    ]


def test_avoids_shuffling_texts_when_line_numbers_can_be_broadcast(
    spark, setting, capsys
):
    setting(BROADCAST_LIMIT_KEY, "10000")
    text = "\n".join(generate_text(10, seed) for seed in range(500))
    result_df = dedup_lines(documents(spark, [text, text]), BOILERPLATE_TREE)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert collect_sorted_rows(result_df) == [
        (0, text, 500, []),
        (1, "", 500, list(range(500))),
    ]


def test_checkpoints_of_duplicate_lines_are_much_smaller_than_their_text(
    spark, monkeypatch
):
    text = "\n".join(generate_text(2000, seed) for seed in range(60))
    docs_df = documents(spark, [text, text])
    shared_dir = Path(get_shared_folder(spark))
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_and_retain(df):
        # Keep a reference, because Spark deletes the checkpoint files of unreferenced DataFrames.
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_retain)
    first_rdd_id = spark.sparkContext.emptyRDD().id()
    assert collect_sorted_rows(
        dedup_lines(docs_df, BOILERPLATE_TREE), "doc_id", "text"
    ) == [(0, text), (1, "")]
    rdd_ids = range(first_rdd_id, spark.sparkContext.emptyRDD().id())
    checkpoint_bytes = sum(
        file.stat().st_size
        for rdd_id in rdd_ids
        for file in shared_dir.glob(f"*/rdd-{rdd_id}/part-*")
    )
    assert 0 < checkpoint_bytes < len(text) / 10


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
