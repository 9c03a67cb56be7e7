"""Reference SQL for the named jobs, written independently in DuckDB's dialect.

Each ``sql/<job>.sql`` holds the final SELECT of one job; ``sql/_common.sql``
holds the shared definitions (current versions, live postings, the chart walk,
periods, roll-ups) it builds on. The tests run both engines over the same
tables and compare the results.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("ledgerframe.plans") / "sql"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(job: str) -> str:
    """The complete statement for ``job``: shared definitions, then its SELECT."""
    common = (_FOLDER / "_common.sql").read_text()
    body = (_FOLDER / f"{job}.sql").read_text()
    return f"{common}\n{body}"
