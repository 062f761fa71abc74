"""Equivalent SQL, in DuckDB's dialect, that defines each query's expected result.

The SQL is written for clarity rather than scale, and the tests compare each query against it.
``<query>.sql`` is in the query's package. Within it, ``{{name}}`` expands to
``shared_sql/<name>.sql`` or to another query's SQL. ``{{name: old=new, ...}}`` does the same, but
replaces nested references to ``old`` with ``new``.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_SQL_DIR = _ROOT / "shared_sql"


def load_equivalent_sql() -> dict[str, str]:
    """Return the SQL of each query that has any. The SQL reads the landing tables by name."""
    paths = (
        path for path in sorted(_ROOT.glob("*/*.sql")) if path.parent != _SHARED_SQL_DIR
    )
    return {
        path.stem: expand_sql_references(path.read_text(encoding="utf-8"))
        for path in paths
    }


def shared_sql(name: str) -> str:
    """Return the expanded SQL of a shared fragment, such as ``history``."""
    return expand_sql_references(f"{{{{{name}}}}}")


def expand_sql_references(sql: str, **overrides: str) -> str:
    """Recursively expand all ``{{name}}`` references in ``sql``."""

    def resolve_reference(match: re.Match) -> str:
        merged_overrides = overrides | dict(re.findall(r"(\w+)=(\w+)", match[2]))
        name = merged_overrides.pop(match[1], match[1])
        shared_path = _SHARED_SQL_DIR / f"{name}.sql"
        [path] = [shared_path] if shared_path.exists() else _ROOT.glob(f"*/{name}.sql")
        return expand_sql_references(
            path.read_text(encoding="utf-8"), **merged_overrides
        )

    return re.sub(r"\{\{(\w+)([^}]*)\}\}", resolve_reference, sql)
