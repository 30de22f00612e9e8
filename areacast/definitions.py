"""Reference SQL definitions for results that can be specified exactly.

The definitions use the DuckDB dialect and are stored in ``sql`` directories next to the jobs. Tests
validate job output against them. Each file can query the raw tables and any other definitions
listed in its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = re.findall(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    dependencies = (
        dep
        for direct_dep in " ".join(uses_lines).split()
        for dep in _resolve_dependencies(direct_dep)
    )
    return list(dict.fromkeys([*dependencies, name]))


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL query over views named after the raw tables."""
    statements = _load_sql_statements()
    ctes = (
        f"{dep} AS MATERIALIZED (\n{statements[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
