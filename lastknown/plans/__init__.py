"""Built-in jobs over a directory of exported sensor data. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist data write to a new directory under ``spark.checkpoint.dir``, which the returned DataFrame reads from.
Jobs that can be expressed in SQL have an equivalent DuckDB query in an adjacent ``.sql`` file named after the job.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

AREAS = "lifecycle operations topics messages latest lookups upkeep history live audits fleet learning".split()


def get_all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in jobs by name: the public functions defined in each area's ``jobs`` module."""
    modules = [import_module(f"{__name__}.{area}.jobs") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the available SQL queries, keyed by job name. The queries read from views named after the tables."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
