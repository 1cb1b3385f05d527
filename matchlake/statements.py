"""DuckDB reference SQL that tests use to verify the result of each query.

The statements are stored in `sql/` folders next to the plans. A statement can reference other statements
by name, and declares these dependencies on a line starting with `-- uses:`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statements() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Return the statement in `<name>.sql` with its dependencies inlined."""
    return inline_dependencies(_load_sql_files()[name])


def inline_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of `sql` as CTEs, so that it reads only input tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(query))):
            collect_dependencies(_load_sql_files()[name])
            dependencies[name] = _load_sql_files()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
