"""Reference SQL for the deterministic jobs.

Each ``sql/<name>.sql`` file states in plain SQL what the job of the same
name returns, over views named after the tables.  ``@name`` inside a file
stands for the text of ``sql/name.sql``; helper files (such as
``prepared_ratings``) are shared parts.  The SQL is for checking the Spark
jobs on small tables with an independent engine.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared parts, not results of a job of their own.
HELPERS = {"prepared_ratings", "supported_visits", "rated_split", "predictions", "labels",
           "relabelled", "resolved_requests", "top5_scored", "answers", "visit_problems",
           "stale_ratings", "holdout_lists"}

_REF = re.compile(r"@([a-z0-9_]+)")


def reference_sql(name: str) -> str:
    """The expanded SQL text for ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _REF.sub(lambda m: "\n" + reference_sql(m.group(1)) + "\n", text)


def job_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)
