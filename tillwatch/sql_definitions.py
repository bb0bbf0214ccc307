"""Reference SQL definitions of the job results.

Each ``<job name>.sql`` file sits next to its job's module and computes the same result in simple,
unoptimized DuckDB SQL. It documents the job, and the tests compare the job's output against it.
Queries may reference the tables defined in ``plans/common_tables.sql`` and other jobs' results.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_COMMON_TABLES = _PACKAGE / "plans" / "common_tables.sql"
_TABLE_REFERENCE = re.compile(r"FROM (\w+)")


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained query over the source tables for each job with a SQL definition."""
    common_sql = _COMMON_TABLES.read_text(encoding="utf-8")
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path != _COMMON_TABLES
    }

    def inline_reference(match: re.Match) -> str:
        subquery = statements.get(match[1])
        return f"FROM (\n{subquery})" if subquery else match[0]

    return {
        name: f"{common_sql}SELECT * FROM (\n{_TABLE_REFERENCE.sub(inline_reference, statement)})"
        for name, statement in statements.items()
    }
