"""Run every query on sample, edge-case and empty tables, comparing with reference SQL if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filmloom.operators.skew import HOT_KEY_SETTING
from filmloom.queries.definitions import build_definition_sql, has_definition
from filmloom.queries.index import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module")
def every_plan_checked(spark):
    """Also check intermediate write and checkpoint plans; the final plan only reads their output."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: write(assert_scalable_plan(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        )
        yield


def check_query(session, data_dir, name):
    actual = assert_scalable_plan(QUERIES[name](session, data_dir)).toArrow()
    if has_definition(name):
        expected = run_sql(data_dir, build_definition_sql(name))
        assert actual.column_names == expected.column_names
        assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def checks(request, spark, every_plan_checked, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, because a single case leaves most cores idle."""
    salting_session = spark.newSession()
    salting_session.conf.set(HOT_KEY_SETTING, 10)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (salting_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (kind, name): pool.submit(check_query, *inputs[kind], name)
        for kind, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, tables, name):
    checks[tables, name].result()
