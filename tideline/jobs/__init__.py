"""Ready-to-run jobs over the tables of a ride and delivery service.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept an
``output`` folder, which defaults to a scratch folder kept for the lifetime of the application.
Where a job can be expressed in SQL, ``sql/<job>.sql`` provides a DuckDB query as its specification.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame


def get_job_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in a job module that takes ``data_dir``."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name != "common"
    )
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_sql_specifications() -> dict[str, str]:
    """Return the DuckDB reference query for each job that has one, keyed by job name."""
    sql_files = sorted((files(__name__) / "sql").iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
