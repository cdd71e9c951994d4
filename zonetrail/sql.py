"""Reference SQL implementations of the exact queries, in the DuckDB dialect.

They favor clarity over scalability and share no logic with the Spark jobs, which are tested against them.
Each ``sql/<name>.sql`` file contains one statement. A ``-- uses: a, b`` line declares the statements it depends on.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a self-contained statement, with dependencies as CTEs, over views named after the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_statement_names() -> set[str]:
    """Return the names accepted by ``build_statement``."""
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("**/sql/*.sql")
    }
