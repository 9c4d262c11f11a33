"""Predefined queries that run the library's jobs and reports on a directory of input datasets.

Every query is a function of (spark, data_dir) that returns a DataFrame. Queries that write tables
use a new scratch warehouse, which exists for the lifetime of the application.

Each topic has a `<topic>_sql` module with the equivalent DuckDB SQL for its queries, in constants
named after the queries in uppercase. The tests compare the Spark and DuckDB results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "star",
    "staging",
    "upkeep",
    "fact_steps",
    "scans",
    "profiling",
    "revenue",
    "arrivals",
    "listening",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
