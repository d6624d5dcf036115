"""Plain SQL statements of what each report returns, for checking the jobs.

Each file states one report naively (correlated subqueries, no rewrites) over
views named like the tables, in a dialect DuckDB and Spark SQL both read.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all bundled statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
