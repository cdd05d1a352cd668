"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from pathlib import Path

import duckdb

from stonetrade.plans import sql
from stonetrade.schemas import TABLE_SCHEMAS
from stonetrade.sources.base import table_path

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, counting duplicates. Each may be a DataFrame or a list of tuples."""
    actual, expected = (
        collect_sorted_rows(data) if hasattr(data, "toArrow") else _sort_rows(data)
        for data in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df):
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL against `data_dir` and return a DuckDB relation."""
    return connect_duckdb(data_dir).sql(sql.statement(query_name))


def assert_matches_sql(df, data_dir, query_name):
    """Assert that `df` has the same columns, types and rows as the result of the query's reference SQL."""
    expected = run_reference_sql(data_dir, query_name)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} is not {expected.columns} {types}"
    assert_same_rows(df, expected.fetchall())


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_rows(rows):
    """Sort rows by non-numeric values first, so that floating-point error rarely affects the order."""

    def sort_key(row):
        numeric_mask = [isinstance(value, int | float) for value in row]
        text_keys = [
            "" if is_numeric else repr(value)
            for value, is_numeric in zip(row, numeric_mask)
        ]
        return text_keys, [
            float(f"{value:.9g}")
            for value, is_numeric in zip(row, numeric_mask)
            if is_numeric
        ]

    return sorted(map(tuple, rows), key=sort_key)
