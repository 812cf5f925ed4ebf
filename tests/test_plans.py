"""Tests comparing every plan that has an exact result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from songtide.plans import sql
from songtide.plans.index import all_plans
from tests.compare import assert_matches

PLANS_WITH_SQL = [name for name in all_plans() if sql.has_statement(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected cases concurrently, since one plan leaves most cores idle on small data."""

    def compare_with_sql(name, data):
        input_dir = {"realistic": data_dir, "odd": odd_dir}[data]
        assert_matches(
            all_plans()[name](spark, input_dir), sql.build_statement(name), input_dir
        )

    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare_with_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "odd"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_retained_load_counts_files_in_every_directory(spark, odd_dir):
    summary_df = all_plans()["retained_landing_load"](spark, odd_dir)
    assert_matches(
        summary_df.select(summary_df.columns[:4]),
        sql.build_statement("retained_files"),
        odd_dir,
    )
