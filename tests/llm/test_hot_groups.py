"""Test that joins on skewed keys are split across tasks, even when neither side can be broadcast."""

from clickmill.llm.components import connected_components
from clickmill.llm.jaccard import jaccard_join
from clickmill.llm.line_templates import dedup_lines, find_recurring_lines
from clickmill.llm.plans import default_mix
from tests.cluster import get_skew_join_keys
from tests.llm.corpus import WORDS, documents, generate_text
from tests.support import collect_sorted_rows


def test_connected_components_splits_skewed_join_on_hub_with_highest_id(spark):
    edges_df = spark.range(3000, numPartitions=3).selectExpr("id", "3000L")
    assert ("other",) in get_skew_join_keys(
        spark, lambda: connected_components(edges_df)
    )


def test_jaccard_join_splits_skewed_joins_on_large_core_and_component(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(100, 1)} page {page} {generate_text(100, 2)}"
            for page in range(1500)
        ],
    )
    assert {("core",), ("component",)} <= get_skew_join_keys(
        spark, lambda: jaccard_join(docs_df)
    )


def test_find_recurring_lines_splits_skewed_join_on_common_token(spark):
    docs_df = documents(spark, [f"Posted by {name} in news" for name in WORDS])
    assert ("leaf", "place", "token") in get_skew_join_keys(
        spark, lambda: find_recurring_lines(docs_df)
    )


def test_dedup_lines_splits_skewed_join_on_duplicate_rows_with_boilerplate(spark):
    rows = [
        (doc_id, f"Accept all cookies\n{generate_text(30, doc_id)}")
        for doc_id in range(6)
    ]
    docs_df = documents(spark, rows + rows[:1] * 3000)
    assert ("row_high", "row_low") in get_skew_join_keys(
        spark, lambda: dedup_lines(docs_df)
    )


def test_mix_splits_skewed_join_on_duplicate_rows_and_keeps_them_all(spark):
    docs_df = documents(
        spark, [(0, generate_text(3, 0))] * 30_000 + [(1, generate_text(3, 1))]
    )
    mix = default_mix(docs_df)
    assert ("row_high", "row_low") in get_skew_join_keys(
        spark, lambda: mix.documents(docs_df)
    )
    assert collect_sorted_rows(mix.documents(docs_df)) == collect_sorted_rows(docs_df)
