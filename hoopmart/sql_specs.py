"""Reference SQL specifications of the queries, in DuckDB's dialect.

Each package stores them in `sql/<query>.sql`. They favor readability over performance and share no
code with the Spark implementation; the tests require both to return the same rows. A statement may
reference raw tables and other statements by name.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load the unmodified text of every SQL statement, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def get_spec_sql(name: str) -> str:
    """Return the named statement as a self-contained query over the raw tables."""
    return prepend_ctes(f"SELECT * FROM {name}", statements())


def prepend_ctes(query: str, sql_by_name: Mapping[str, str]) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in sql_by_name and name not in dependencies:
                collect_dependencies(sql_by_name[name])
                dependencies[name] = sql_by_name[name]

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return f"WITH {ctes}\n{query}" if dependencies else query
