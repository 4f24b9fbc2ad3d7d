"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` file is a statement over the landed tables, registered as views
under their own names, and over the named blocks of ``shared.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of the job ``name``: the shared blocks, then the job's own statement."""
    shared, own = (resources.files(__name__).joinpath(f"{part}.sql").read_text().rstrip() for part in ("shared", name))
    comments, body = re.match(r"((?:--[^\n]*\n)*)(.*)", own, re.DOTALL).groups()
    return f"{comments}{shared}" + (f",\n{body.removeprefix('WITH ')}" if body.startswith("WITH ") else f"\n{body}")


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    files = (p.name for p in resources.files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in files if name.endswith(".sql") and name != "shared.sql")
