"""Test that queries with a reference SQL statement return the same columns, types and rows as that statement.

Single-threaded planning dominates the runtime of small queries, so each group of checks runs concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from spendlens.queries import catalogue, plain_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]

# Together, these queries cover every join with a fallback strategy for tables too large to broadcast.
JOIN_QUERIES = [
    "category_recommendations",
    "apply_discounts",
    "campaign_lift",
    "holdout_trial_report",
]
SUPPLIED_DATA_QUERIES = ["rfm_segments", "campaign_performance"]
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check_plan(df) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked_too():
    """Check the plan of every written DataFrame, since a job that stores its result returns only a file scan."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df) -> None:
        check_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def check(spark, data_dir, name) -> None:
    result_df = QUERIES[name](spark, str(data_dir))
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, data_dir, name)
    else:
        result_df.collect()
    check_plan(result_df)


@pytest.fixture(scope="module")
def outcome():
    """Yield a function that submits checks for all selected cases of a test, then waits for the current case."""
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_and_wait(request, spark, data_dir) -> None:
            for item in request.session.items:
                if item.function is request.function and item.nodeid not in futures:
                    futures[item.nodeid] = pool.submit(
                        check, spark, data_dir, item.callspec.params["name"]
                    )
            futures[request.node.nodeid].result()

        yield submit_and_wait
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_matches_sql_without_broadcast_joins(
    request, outcome, large_spark, rough_dir, name
):
    outcome(request, large_spark, rough_dir)


@pytest.mark.parametrize("name", SUPPLIED_DATA_QUERIES)
def test_matches_sql_on_supplied_data(request, outcome, spark, data_root, name):
    outcome(request, spark, data_root / "sf0.01")
