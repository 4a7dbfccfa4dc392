"""Test every plan against its reference SQL, on an edge-case dataset and on an empty one."""

from pathlib import Path

import pytest

from clickmill.plans.catalogue import discover_plans, statement, summary
from tests.statements import assert_matches_sql

PLANS = discover_plans()
PLAN_NAMES_WITH_SQL = [name for name, plan in PLANS.items() if statement(plan)]


@pytest.mark.parametrize("name", PLAN_NAMES_WITH_SQL)
def test_plan_matches_reference_sql(spark, odd_data, name):
    assert_matches_sql(PLANS[name](spark, odd_data), statement(PLANS[name]), odd_data)


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, no_data, name):
    result_df = PLANS[name](spark, no_data)
    if name in PLAN_NAMES_WITH_SQL:
        assert_matches_sql(result_df, statement(PLANS[name]), no_data)
    else:
        assert result_df.isEmpty()


def test_every_plan_has_summary():
    assert all(summary(plan).endswith(".") for plan in PLANS.values())


def test_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in PLANS if f"`{name}`" not in readme] == []
