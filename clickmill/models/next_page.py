"""Predict the most likely next pages from page-to-page transition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from clickmill.operators.ordered import top_k

NEXT_PAGES_SCHEMA = (
    "from_url string, place int, to_url string, moves bigint, probability double"
)


def fit_next_pages(transitions: DataFrame, k: int = 3) -> DataFrame:
    """Return each page's `k` most frequent destinations. `transitions` holds the count (`moves`) per page pair."""
    top_destinations = top_k(
        transitions, ["from_url"], [desc("moves"), asc("to_url")], k
    )
    totals = transitions.groupBy("from_url").agg(F.sum("moves").alias("all_moves"))
    return top_destinations.join(totals.hint("merge"), "from_url").selectExpr(
        "from_url", "place", "to_url", "moves", "moves / all_moves AS probability"
    )


def with_test_results(model: DataFrame, test_transitions: DataFrame) -> DataFrame:
    """Add each prediction's held-out transition count (`test_hits`) and its source page's total (`test_moves`)."""
    hits = test_transitions.selectExpr("from_url", "to_url", "moves AS test_hits")
    totals = test_transitions.groupBy("from_url").agg(
        F.sum("moves").alias("test_moves")
    )
    joined = model.join(hits, ["from_url", "to_url"], "left").join(
        totals, "from_url", "left"
    )
    return joined.select(*model.columns, "test_hits", "test_moves").fillna(
        0, ["test_hits", "test_moves"]
    )
