"""Runnable jobs that read inputs, apply operators, write any output tables and return a DataFrame.

A job takes a SparkSession and a `source`: a directory, `catalog:<database>`, or a `Marketplace` of several stores.
Jobs that write tables also take a `target`, which defaults to a new path under the checkpoint directory. A job's
keyword-only parameters are exposed as CLI options.
"""

from importlib import resources


def get_reference_sql(job: str) -> str | None:
    """Return the reference DuckDB SQL for a job with default parameters, or None if it has no SQL equivalent."""
    sql_file = resources.files(__package__) / "sql" / f"{job}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
