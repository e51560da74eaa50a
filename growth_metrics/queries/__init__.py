"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds Parquet tables.

Where a query can be expressed in plain SQL, the adjacent ``<NAME>_SQL`` constant is its DuckDB
reference implementation, written for clarity rather than scale. The tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.queries import (
    activity,
    cleaning,
    incremental,
    kpis,
    lifecycle,
    loading,
    north_star,
    reports,
    retention,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    cleaning,
    validation,
    kpis,
    north_star,
    reports,
    lifecycle,
    activity,
    retention,
    incremental,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name, in ``TOPICS`` order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
