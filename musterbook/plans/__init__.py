"""Jobs defined as functions of ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

The functions only connect tables to operators. Jobs that can be expressed in plain SQL have an
adjacent ``.sql`` file of the same name, in DuckDB's dialect, and the tests compare their results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Default report labels, fixed so that results are reproducible.
EVENT = "Harvest Games"
RUN_TIME = datetime(2027, 1, 1, 12)


def all_queries() -> dict[str, Query]:
    """Discover all job functions and return them keyed by name."""
    subpackages = (module_info.name for module_info in pkgutil.iter_modules(__path__))
    modules = (
        import_module(f"{__name__}.{subpackage}.queries") for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the job's equivalent SQL statement over the input tables, if there is one."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs defined in ``terms.sql`` to a SQL query."""
    ctes = (resources.files(__name__) / "terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{sql}\n)"
