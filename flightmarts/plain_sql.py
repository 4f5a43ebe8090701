"""Reference queries in plain DuckDB SQL over the raw tables, to verify results independently.

Each package keeps its statements in ``sql/<result>.sql``. They favour clarity over speed, and
declare dependencies with ``-- uses: <result>, ...`` lines. With ``<result> as <raw table>``, a
result shadows a raw table in the statements that follow.
"""

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> list[str]:
    """Return the sorted names of all results that have a SQL statement."""
    return sorted(_load_statements())


def build_statement(result_name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = []
    for dependency in _resolve_dependencies(result_name):
        name, _, alias = dependency.partition(" as ")
        ctes.append(f"{alias or name} AS MATERIALIZED (\n{_load_statements()[name]})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {result_name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(reference: str) -> list[str]:
    headers = re.findall(
        r"^-- uses: (.*)",
        _load_statements()[reference.partition(" as ")[0]],
        re.MULTILINE,
    )
    direct_deps = (name for header in headers for name in header.split(", "))
    return list(
        dict.fromkeys(
            [
                *(dep for name in direct_deps for dep in _resolve_dependencies(name)),
                reference,
            ]
        )
    )
