"""Discovery of named queries: public functions in job modules that take ``(spark, data_dir)``."""

import importlib
import importlib.util
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gapwatch import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query_function(name: str, func: Callable, module_name: str) -> bool:
    signature = inspect.signature(func)
    return (
        func.__module__ == module_name
        and not name.startswith("_")
        and list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    queries = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: f
                for name, f in functions
                if _is_query_function(name, f, module.name)
            }
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query's full result, or None if there is none."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )
