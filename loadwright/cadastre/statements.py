"""Read the DuckDB SQL files, stored next to the jobs, that define their expected results."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def result_sql(job: Callable) -> str | None:
    """Return the query for the job's full result, or None if it cannot be expressed in SQL."""
    return _read_job_sql(job, f"{job.__name__}.sql")


def fixed_columns_sql(job: Callable) -> str | None:
    """Return the query for the job's deterministic columns (e.g. no random or unordered keys)."""
    return _read_job_sql(job, f"{job.__name__}_fixed_columns.sql")


def exact_sql(job: Callable) -> str | None:
    """Return the query for the exact values that the job estimates."""
    return _read_job_sql(job, f"{job.__name__}_exact.sql")


def _read_job_sql(job: Callable, filename: str) -> str | None:
    file = files(job.__module__.rpartition(".")[0]) / filename
    return file.read_text(encoding="utf-8") if file.is_file() else None
