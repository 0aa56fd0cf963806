"""Tests that every query with reference SQL returns the same result as running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.operators.skew import MAX_GROUP_ROWS_SETTING
from shoptrail.queries.catalog import discover_queries
from shoptrail.runtime import materialize, materialize_as_table
from tests.support import assert_matches_sql, get_data_dir_or_skip, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# All DataFrame actions that the library uses to trigger a Spark job.
ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")


def with_plan_check(action):
    def wrapper(df, *args, **kwargs):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
        return action(df, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module")
def checked_plans(spark):
    """Fail any job whose plan has an unscalable operator, including jobs that run before a query's last checkpoint or write."""
    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ACTIONS:
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, checked_plans, awkward_dir, empty_dir):
    """Run all selected cases concurrently, because a single query on tiny tables leaves most cores idle."""
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(MAX_GROUP_ROWS_SETTING, "100")

    def compare_with_sql(name, tables):
        session = hot_key_session if tables == "awkward" else spark
        data_dir = {"awkward": awkward_dir, "empty": empty_dir}.get(
            tables
        ) or get_data_dir_or_skip("sf0.01")
        assert_matches_sql(
            QUERIES_WITH_SQL[name](session, data_dir),
            get_reference_sql(QUERIES_WITH_SQL[name]),
            data_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("cut_lineage", [materialize, materialize_as_table])
def test_plan_check_detects_cross_join_before_lineage_truncation(
    spark, checked_plans, cut_lineage
):
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        cut_lineage(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
