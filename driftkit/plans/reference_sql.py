"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over
the installation's tables registered as views under their own names.  It is
written for DuckDB and serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("driftkit.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (resources.files("driftkit.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
