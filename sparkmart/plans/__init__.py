"""Built-in jobs for ledger feeds and database catalog exports.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that persist
their output read it back and return it. They write to the given `target` table or `schema`, or by
default to a new schema in the shared directory. `sql/` contains equivalent DuckDB queries for most
jobs, which the tests use to verify the results.
"""

from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the jobs that this package's modules export in `__all__`, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}") for info in iter_modules(__path__)
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
