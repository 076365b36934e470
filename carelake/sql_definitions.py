"""Load the reference SQL definitions of the jobs.

A `.sql` file next to a job's code defines its result in DuckDB SQL, written for clarity rather
than scale. It serves as the job's specification, and the tests compare their outputs. A
`-- uses: a, b` directive makes other definitions available as CTEs named after their files.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def load_sql(name: str) -> str:
    """Return the named definition as one query over the raw tables, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
