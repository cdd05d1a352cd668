"""Read-only SQL over the published tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from stonetrade.errors import NonReadOnlyStatementError
from stonetrade.jobs.current import CurrentTables
from stonetrade.jobs.incremental import FACT_TABLE
from stonetrade.session import create_isolated_session
from stonetrade.storage.releases import ReleaseLog
from stonetrade.storage.tables import TableStore

# Catalyst plan nodes for the two ways a query can execute external code: TRANSFORM ... USING,
# and the reflect family of functions.
_EXTERNAL_CODE_MARKERS = (
    '"class":"org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation"',
    '"class":"org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection"',
)


def query_gold(
    gold: TableStore,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
    version: int | None = None,
) -> DataFrame:
    """Run a query against the current `gold` tables, or those of a lake `version`. No other views are visible.

    `parameters` are bound to the `:name` or `?` markers and are never parsed as SQL. Non-query
    statements raise `NonReadOnlyStatementError` before execution, and invalid queries raise Spark's
    own error. Read access control is left to storage permissions.
    """
    spark = create_isolated_session(gold.spark)
    _require_read_only_query(spark, statement)
    for name, df in _load_tables(TableStore(spark, gold.root.path), version).items():
        df.createOrReplaceTempView(name)
    result = spark.sql(statement, args=parameters)
    plan = result._jdf.queryExecution().analyzed().toJSON()
    if any(node in plan for node in _EXTERNAL_CODE_MARKERS):
        raise NonReadOnlyStatementError(
            "a query may not run scripts or call Java methods"
        )
    return result


def _load_tables(gold: TableStore, version: int | None) -> dict[str, DataFrame]:
    if version is None:
        current = CurrentTables(gold)
        return {name: current.read(name) for name in current.gold_names()}
    commits = ReleaseLog(gold).read(version).commits["gold"]
    tables = {
        name: gold.find(name, commit)
        for name, commit in commits.items()
        if name != FACT_TABLE
    }
    return {name: df for name, df in tables.items() if df is not None}


def _require_read_only_query(spark: SparkSession, statement: str) -> None:
    """Reject non-query statements using Spark's parser, because `spark.sql` executes commands eagerly."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(statement.strip().removesuffix(";"))
    except ParseException as parse_error:
        # Raises Spark's syntax error if the text is not a valid statement of any kind.
        parser.parsePlan(statement)
        raise NonReadOnlyStatementError("only queries are allowed") from parse_error
