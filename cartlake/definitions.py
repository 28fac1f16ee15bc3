"""Reference SQL definitions of the job outputs, for DuckDB with its time zone set to UTC.

Each definition is a ``.sql`` file next to its job. They are written for clarity, not scale, and the tests
compare the Spark results against them. Two comment directives allow reuse: ``-- uses: a, b`` exposes
``a.sql`` and ``b.sql`` as CTEs with those names, and ``-- continue with: a`` inlines the
contents of ``a.sql``, which can then read the CTEs defined just above it.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_CONTINUE_PATTERN = re.compile(r"^-- continue with: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _expand_statement(name: str) -> str:
    return _CONTINUE_PATTERN.sub(
        lambda match: _load_sql_files()[match[1]], _load_sql_files()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the ``lake_*``, ``topic_*`` and ``csv_lines`` tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_expand_statement(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_expand_statement(name)})"
        if ctes
        else _expand_statement(name)
    )
