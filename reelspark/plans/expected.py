"""Unoptimized DuckDB reference queries that define the jobs' expected results.

Queries reference the raw inputs by name. A query can also depend on the results of other queries,
declared in a line like ``-- uses: movie_profile, rating_matrix``.
"""

import re
from importlib.resources import files

_SQL_DIR = files("reelspark.plans") / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def build_expected_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
