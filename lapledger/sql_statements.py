"""Reference implementations of the jobs in plain DuckDB SQL.

A job's statement is stored next to its module as ``<job name>.sql``. The statements favour
readability over scalability, and the tests compare each job's output with its statement's result.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).parent / "plans" / "facts.sql"


def has_statement(job: Callable) -> bool:
    """Return whether the job has reference SQL. Estimates and trained models cannot have any."""
    return _statement_path(job).exists()


def load_statement(job: Callable) -> str:
    """Load the job's reference SQL as a self-contained statement over the source tables."""
    return with_shared_ctes(_statement_path(job).read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs from ``plans/facts.sql`` to a statement."""
    return (
        f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )


def _statement_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
