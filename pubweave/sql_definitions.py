"""Plain-SQL reference definitions of the jobs, for validating results with DuckDB.

A job's definition is the ``.sql`` file of the same name next to its code. Definitions are written
for clarity rather than performance. A definition declares its dependencies in a header line such
as ``-- uses: prepare_wos, author_affiliations``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables for the named definition."""
    return prepend_dependencies(_load_definitions()[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = _parse_dependencies(query)
    while pending:
        name = pending.pop()
        dependencies[name] = _parse_dependencies(_load_definitions()[name])
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _parse_dependencies(query: str) -> list[str]:
    header = _USES_PATTERN.search(query)
    return header.group(1).split(", ") if header else []


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
