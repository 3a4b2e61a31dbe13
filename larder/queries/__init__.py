"""Predefined queries: each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that run a job write its output to scratch space; run the job directly or via the CLI to persist it.
Companion `<module>_sql` modules hold the equivalent DuckDB SQL that the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

# Default as-of date for the queries.
REPORT_DATE = date(2025, 7, 13)

TOPICS = (
    "catalog",
    "stock",
    "shoppers",
    "risk",
    "pricing",
    "recommendations",
    "loading",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{topic}") for topic in TOPICS)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
