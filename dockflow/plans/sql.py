"""Reference DuckDB queries that define each job's expected result, written for clarity rather than scale."""

import inspect
from collections.abc import Callable
from functools import partial
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def get_sql_path(job: Callable) -> Path:
    """Return the path of ``<job name>.sql`` next to the job's module. Not every job has this file."""
    job = job.func if isinstance(job, partial) else job
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def inline_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a query, producing one statement that depends only on the input tables."""
    return f"{_SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def load_equivalent_sql(job: Callable) -> str:
    return inline_shared_views(get_sql_path(job).read_text("utf-8"))
