"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is one SELECT over the common table expressions of
``load_tables.sql``; :func:`reference_sql` joins the two into one statement
that runs against views named after the raw tables. Tests compare the Spark
jobs with these statements on small inputs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "load_tables.sql")


def reference_sql(name: str) -> str:
    """The full statement for job ``name``: shared CTEs, then its SELECT.

    A statement about a second load repeats the shared CTEs at ``/* load_tables */``.
    """
    return with_tables(_read(name).replace("/* load_tables */", _read("load_tables")))


def with_tables(select_sql: str) -> str:
    """A statement running ``select_sql`` over the shared load CTEs."""
    return "WITH\n" + _read("load_tables") + "\n" + select_sql
