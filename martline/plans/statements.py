"""Reference SQL for each job's expected output, used to verify the Spark plan against another engine (DuckDB)."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_FRAGMENTS_DIR = Path(__file__).parent / "fragments"


def expand_fragments(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder with the contents of ``fragments/<name>.sql``."""
    fragments = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _FRAGMENTS_DIR.glob("*.sql")
    }
    while (expanded := Template(statement).safe_substitute(fragments)) != statement:
        statement = expanded
    return statement


def read_job_sql(job: Callable) -> str | None:
    """Read and expand ``<job name>.sql`` next to the job's module, or return None if it doesn't exist."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_fragments(path.read_text(encoding="utf-8")) if path.exists() else None
