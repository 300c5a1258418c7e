"""DuckDB reference queries that the tests compare the Spark results against.

Each `.sql` file under this package holds one SELECT and is named after its result. It may reference
the input tables and any other statement by name; `inline_dependencies` prepends the referenced
statements as common table expressions (CTEs).
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in sql_paths}


def _resolve_dependencies(query: str, resolved: dict[str, str]) -> dict[str, str]:
    for name in _TABLE_REFERENCE_PATTERN.findall(query):
        if name in _load_statements() and name not in resolved:
            _resolve_dependencies(_load_statements()[name], resolved)
            resolved[name] = _load_statements()[name]
    return resolved


def names() -> list[str]:
    """Return the names of all statements, including shared intermediate ones."""
    return sorted(_load_statements())


def _prepend_ctes(ctes: dict[str, str], query: str) -> str:
    # Materialize the CTEs so DuckDB cannot reorder joins across them; it misestimates their sizes.
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query


def inline_dependencies(query: str) -> str:
    """Prepend a query's transitive dependencies as CTEs, so it needs only the input tables."""
    return _prepend_ctes(_resolve_dependencies(query, {}), query)


def statement(name: str, **table_overrides: str) -> str:
    """Return the named statement with its dependencies inlined.

    Passing `table="other"` substitutes the statement `other` for the input table `table`.
    """
    override_ctes = {
        table: statement(source_name) for table, source_name in table_overrides.items()
    }
    return _prepend_ctes(override_ctes, inline_dependencies(_load_statements()[name]))
