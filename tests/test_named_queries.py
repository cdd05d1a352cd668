"""Compare each named query with its independent reference SQL on four kinds of input."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from stonetrade.plans import sql
from stonetrade.plans.catalog import named_queries
from stonetrade.schemas import TABLE_SCHEMAS
from stonetrade.storage.tables import TableStore
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.samples import write_tables

QUERIES = named_queries()
LAKE_QUERIES = [
    name for name in sql.names() if "lake_dir" in signature(QUERIES[name]).parameters
]
# The two end-to-end pipelines require at least one export batch to publish.
EMPTY_INPUT_QUERIES = sorted(
    set(QUERIES) - {"ingest_and_refresh", "stream_lake_refresh"}
)
# On empty input, five sources report a failure and three dashboard panels report zeros.
EMPTY_INPUT_ROW_COUNTS = {"ingest_all_sources": 5, "dashboard_session": 3}
# Disallowed in any plan: Cartesian products and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# Allowed only after an aggregation, since they would otherwise send all records of a hot key to one task.
SHUFFLE_OPERATORS = (
    "Window",
    "Sort",
    "RepartitionByExpression",
    "FlatMapGroupsInArrow",
    "FlatMapGroupsInPandas",
)


def emits_bronze_records(node):
    """Return whether a logical plan emits unaggregated bronze records. Fail if they reach any of SHUFFLE_OPERATORS."""
    if node.nodeName() == "LogicalRelation":
        return "/bronze_" in node.relation().location().rootPaths().mkString()
    children = node.children()
    has_bronze_input = any(
        [emits_bronze_records(children.apply(n)) for n in range(children.size())]
    )
    assert not (
        has_bronze_input and node.nodeName() in SHUFFLE_OPERATORS
    ), f"{node.nodeName()} over single records"
    return has_bronze_input and node.nodeName() != "Aggregate"


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    emits_bronze_records(df._jdf.queryExecution().optimizedPlan())


def run_checks_concurrently(request, check):
    """Run `check(name)` concurrently for all selected tests using the fixture; serial runs leave most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, name)
            for name in {test.callspec.params["name"] for test in tests}
        }


@pytest.fixture(scope="module", params=["sample_dir", "untidy_dir"])
def checks_from_bronze(request, spark):
    data_dir = request.getfixturevalue(request.param)
    original_write = TableStore._write

    def check_and_write(store, name, df, *args, **kwargs):
        assert_scalable(df)
        return original_write(store, name, df, *args, **kwargs)

    def check(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, name)
        assert_scalable(result_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "_write", check_and_write)
        return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def checks_from_the_lake(request, spark, untidy_dir, tmp_path_factory):
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    QUERIES["refresh_all_tables"](spark, untidy_dir, lake_dir)

    def check(name):
        assert_matches_sql(QUERIES[name](spark, untidy_dir, lake_dir), untidy_dir, name)

    return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def checks_on_nothing(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )

    def check(name):
        result_df = QUERIES[name](spark, empty_dir)
        if name in sql.names():
            assert_matches_sql(result_df, empty_dir, name)
        else:
            assert result_df.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    return run_checks_concurrently(request, check)


def test_every_reference_sql_has_named_query():
    assert set(sql.names()) <= set(QUERIES)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(checks_from_bronze, name):
    checks_from_bronze[name].result()


@pytest.mark.parametrize("name", LAKE_QUERIES)
def test_query_on_published_tables_matches_reference_sql(checks_from_the_lake, name):
    checks_from_the_lake[name].result()


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_runs_on_empty_tables(checks_on_nothing, name):
    checks_on_nothing[name].result()
