"""Reference SQL definitions of the results, in the DuckDB dialect.

Each package has a `sql` directory with one file per result, written for clarity rather than for scale.
The tests compare the Spark output against them. A file may select from the raw tables and from other files.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def inline_dependencies(sql: str) -> str:
    """Inline the definitions that `sql` depends on as CTEs, producing one statement over the raw tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_NAME.findall(query):
            if name in _load_definitions() and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})"
        for name, query in {**dependencies, "result": sql}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def get_standalone_sql(name: str) -> str:
    """Return the named definition as a single statement over the raw tables."""
    return inline_dependencies(_load_definitions()[name])
