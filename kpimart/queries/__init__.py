"""Every job and report as a function of ``(spark, data_dir)``, over the tables in one data directory.

The data directory is read-only. Queries that write use a new scratch directory on shared
storage, and return the output read back from it.

Queries expressible in plain SQL have a straightforward DuckDB reference implementation in an
adjacent ``<query>.sql`` file. The tests compare the query's result against it.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of this package's subpackages."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None. The SQL expects views named after the tables."""
    sql_file = files(query.__module__).joinpath(f"{query.__name__}.sql")
    if not sql_file.is_file():
        return None
    shared_sql = (
        files(__name__).joinpath("shared_terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
