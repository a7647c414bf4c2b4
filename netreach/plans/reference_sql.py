"""Plain SQL statements of what several jobs return, kept beside the jobs.

Each ``<name>.sql`` file in this folder states the result of the job of the
same name as one SELECT over the raw tables registered as views under their
table names (DuckDB dialect). The test suite runs both and compares them row
for row, so the SQL is an executable specification of the job, not a second
implementation used in production.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def sql_text(name: str) -> str:
    """The statement of a job; ``{other_job}`` in it stands for that job's own statement."""
    return re.sub(r"\{(\w+)\}", lambda other: f"({sql_text(other[1])})", (HERE / f"{name}.sql").read_text())
