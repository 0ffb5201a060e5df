"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` reads the raw feeds as views named after them and returns
the job's rows; the tests run it over small tables and compare. Shared
definitions (de-duplicated orders, basket lines, the catalogue) are plain
CTEs prepended from ``_common.sql``.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    common = resources.files(__name__).joinpath("_common.sql").read_text()
    body = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return f"WITH {common},\n{body.strip()}" if body.lstrip().startswith("q AS") \
        else body
