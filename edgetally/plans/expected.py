"""Load the ``.sql`` files that define each plan's expected result, for DuckDB in a UTC session.

Queries reference input tables by name. A ``-- uses: a, b`` line declares dependencies on other files' results.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def build_expected_sql(name: str) -> str:
    """Build a self-contained query with the named file and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else ())
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
