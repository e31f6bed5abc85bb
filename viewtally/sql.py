"""DuckDB reference queries for validating job results on data that fits on one machine.

Each ``<name>.sql`` file sits next to the code it describes and reads the stored tables by name.
A ``-- uses: a, b`` line makes the queries in ``a.sql`` and ``b.sql`` available to it as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a query, recursively inlining its dependencies as CTEs."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{load_sql(cte_name)})"
        for cte_name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
