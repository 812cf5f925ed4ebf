"""Reference implementations of the plans in DuckDB SQL, used by the tests to verify results.

Each file holds one SELECT over the input tables, for the plan's default arguments. A line
``-- uses: a, b`` declares dependencies on other files, whose results it reads as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a single statement from the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether the named SQL file exists. Approximate and model plans have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _resolve_dependencies(name: str) -> dict[str, str]:
    query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(query):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: query}
