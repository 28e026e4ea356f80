"""Ready-to-run queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per input table and is never modified. Plans that
write data use a new warehouse under the session's scratch directory.

Each module has a matching ``<module>_sql.py`` with DuckDB reference queries for the tests.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    "importing",
    "messaging",
    "analytics",
    "browsing",
    "editing",
    "modelling",
    "recommending",
    "streams",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name. Plans are the public functions in ``PLAN_MODULES``."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in PLAN_MODULES
    )
    return {
        name: plan
        for module in modules
        for name, plan in getmembers(module, isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
