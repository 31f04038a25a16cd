"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each ``sql/<name>.sql`` file next to a query's code is a straightforward implementation that is not
optimized for scale. The test suite validates the Spark jobs against them. A file declares its
dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build a standalone query over the raw table views, with dependencies inlined as CTEs."""
    sql_paths = {
        p.stem: p for root in (PACKAGE_DIR, *extra_dirs) for p in root.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_paths[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
