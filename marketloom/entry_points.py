"""Registry of the jobs that read from a directory of raw Parquet tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

PACKAGES = (
    "marketloom.plans",
    "marketloom.jobs",
    "marketloom.streaming",
    "marketloom.models",
)
_JOB_PREFIX = "run_"

# Jobs that return another job's result after a round trip through storage, and so share its SQL.
_SQL_ALIASES = {
    "csv_sink": "clean_all",
    "table_sink": "clean_all",
    "sql_source": "top_categories",
    "rfm_export": "rfm_customers",
    "rfm_segmentation": "rfm_summary",
}


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_<name>(spark, data_dir, ...)`` function in the library, keyed by ``<name>``."""
    jobs = {}
    for package in PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    name.startswith(_JOB_PREFIX)
                    and function.__module__ == module_info.name
                ):
                    jobs[name.removeprefix(_JOB_PREFIX)] = function
    return dict(sorted(jobs.items()))


def with_cleaned_views(statement: str) -> str:
    """Prepend the views in ``cleaned_tables.sql`` to a DuckDB statement so it depends only on the raw tables."""
    views = (
        resources.files(__package__)
        .joinpath("cleaned_tables.sql")
        .read_text(encoding="utf-8")
    )
    return f"{views}\nSELECT * FROM (\n{statement})"


def load_sql_definitions() -> dict[str, str]:
    """Load the reference DuckDB query for each job that can be expressed in SQL, keyed by job name.

    The queries read the raw tables and live in the ``sql`` directory next to their jobs. They define the
    expected results as simply as possible and are not optimized for scale.
    """
    statements = {
        file.name.removesuffix(".sql"): with_cleaned_views(
            file.read_text(encoding="utf-8")
        )
        for package in PACKAGES
        if (sql_dir := resources.files(package).joinpath("sql")).is_dir()
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }
    return statements | {
        alias: statements[target] for alias, target in _SQL_ALIASES.items()
    }
