"""Plain SQL statements of what the exactly-defined queries return.

Each query whose result can be stated exactly has a ``<query name>.sql`` file
beside its code in this folder.  The statements run on an embedded SQL
engine over the raw export tables registered under their own names, and
serve as an independent check of the Spark plans in the test suite.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stating the result of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
