"""DuckDB reference SQL for validating the result of each exact query."""

from collections.abc import Callable
from importlib.resources import files


def cross_check_sql(query: Callable) -> str:
    """Return the reference SQL for `query`, which expects views named after the input tables."""
    shared_sql = files(__package__).joinpath("shared_steps.sql").read_text("utf-8")
    query_sql = (
        files(query.__module__).joinpath(f"{query.__name__}.sql").read_text("utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
