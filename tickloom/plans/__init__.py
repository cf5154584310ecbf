"""Predefined queries over a directory of raw tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that maintain
datasets also take a `folder` to store them in; if it is omitted, they build from scratch in the
session's shared directory.
"""

import re
from importlib.resources import files


def load_reference_sql(name: str) -> str:
    """Load the reference DuckDB SQL that the tests use to validate a query's result.

    The SQL files are stored in `sql/`.
    """
    return expand_sql_dependencies(
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_dependencies(sql: str) -> str:
    """Prepend a CTE for each dependency declared in a directive such as `-- uses: a, b`."""
    dependencies = ", ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_reference_sql(name)})" for name in dependencies.split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
