"""Tests that results are unchanged when shuffle output is lost and stages are recomputed."""

import pytest

from clickmill.llm.jaccard import jaccard_join
from clickmill.llm.line_templates import dedup_lines
from clickmill.llm.plans import BOILERPLATE_TREE, default_mix, read_corpus_table
from tests.cluster import losing_shuffles
from tests.support import collect_sorted_rows

OPERATORS = {
    "join": jaccard_join,
    "lines": lambda docs: dedup_lines(docs, BOILERPLATE_TREE),
    "mix": lambda docs: default_mix(docs).documents(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny_data, name):
    docs = read_corpus_table(spark, tiny_data).repartition(3, "doc_id")
    expected = collect_sorted_rows(OPERATORS[name](docs))
    with losing_shuffles(spark, every_seconds=0.15) as lost_shuffles:
        actual = collect_sorted_rows(OPERATORS[name](docs))
    assert lost_shuffles
    assert actual == expected
