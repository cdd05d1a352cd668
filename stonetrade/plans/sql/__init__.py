"""DuckDB reference implementations of the named queries expressible in SQL, used for comparison in tests.

Each file is named after its query. It may select from the input tables, another query, or a shared
relation in `parts`. `<query>__<case>` is the same query over different inputs: a file named
`<table>__<case>` in `parts` overrides that table.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Build a single SQL statement for a query, with its dependencies as common table expressions."""
    sql_files = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def load_sql(relation: str) -> str | None:
        query, _, case = relation.partition("__")
        if relation in sql_files:
            return sql_files[relation].read_text(encoding="utf-8")

        def add_case_suffix(match: re.Match) -> str:
            return (
                f"{match[0]}__{case}"
                if {match[1], f"{match[1]}__{case}"} & sql_files.keys()
                else match[0]
            )

        return (
            _TABLE_REFERENCE_PATTERN.sub(add_case_suffix, load_sql(query))
            if query in sql_files
            else None
        )

    def collect_ctes(relation: str) -> None:
        if relation not in ctes and (sql := load_sql(relation)):
            for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
                collect_ctes(dependency)
            ctes[relation] = sql

    collect_ctes(name)
    definitions = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
