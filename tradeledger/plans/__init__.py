"""Named report and posting jobs over a snapshot folder.

Each job takes ``(spark, snapshot_dir)`` plus keyword parameters with the standard
report settings, opens the typed tables and returns a lazy DataFrame.  Jobs whose
result can be stated in plain SQL ship that SQL beside them in ``plans/sql``; the test
suite runs it in DuckDB over the same files and compares.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, for independent checking."""
    with open(os.path.join(_SQL_DIR, name + ".sql"), encoding="utf-8") as f:
        return f.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
