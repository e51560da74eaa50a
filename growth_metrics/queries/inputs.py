"""Helpers for reading query inputs and resolving output locations."""

import functools
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.operators.cleaning import clean_customers, clean_usage
from growth_metrics.operators.joins import look_up
from growth_metrics.sources.catalog import create_namespace
from growth_metrics.sources.scratch import scratch_path
from growth_metrics.sources.tables import read_table
from growth_metrics.sources.text_files import archived_name, write_lines

logger = logging.getLogger(__name__)

STORE_SETTING = "spark.growth_metrics.store"


def raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read ``customers_raw`` and ``usage_raw``."""
    return read_table(spark, data_dir, "customers_raw"), read_table(
        spark, data_dir, "usage_raw"
    )


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the customer table."""
    return clean_customers(read_table(spark, data_dir, "customers_raw"))


def usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the usage table."""
    return clean_usage(read_table(spark, data_dir, "usage_raw"))


def clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read and clean the customer and usage tables."""
    return customers(spark, data_dir), usage(spark, data_dir)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usage events."""
    return read_table(spark, data_dir, "usage_events")


def restore_csv_folder(
    spark: SparkSession,
    data_dir: str,
    lines_table: str,
    without: DataFrame | None = None,
) -> str:
    """Restore the CSV files archived as lines in ``lines_table`` and return their new directory.

    ``without`` is a file report from a previously restored directory; its files are excluded.
    """
    output_dir = scratch_path(spark, lines_table)
    lines = read_table(spark, data_dir, lines_table)
    if without is not None:
        excluded_names = without.select(
            archived_name(F.col("file_name")).alias("file_name")
        )
        lines = look_up(lines, excluded_names, "file_name", "left_anti")
    write_lines(lines, output_dir)
    return output_dir


def restore_csv_folders(
    spark: SparkSession, data_dir: str, without: DataFrame | None = None
) -> list[str]:
    """Restore the customer and usage export directories, excluding the files in ``without``."""

    def restore_export(lines_table: str, source: str) -> str:
        excluded_files = (
            None if without is None else without.filter(F.col("source") == source)
        )
        return restore_csv_folder(spark, data_dir, lines_table, excluded_files)

    return run_concurrently(
        spark,
        lambda: restore_export("customer_csv_lines", "customers"),
        lambda: restore_export("usage_csv_lines", "usage"),
    )


def persistent_store_path(spark: SparkSession, data_dir: str, job: str) -> str:
    """Return a job's storage path for this input. It is stable across runs, so history accumulates.

    The path is under ``spark.growth_metrics.store`` if set, otherwise under the SQL warehouse
    directory. It is never in scratch storage.
    """
    return f"{_store_root(spark)}/{_job_key(job, data_dir)}"


def namespace(spark: SparkSession, data_dir: str, job: str) -> str:
    """Create a job's catalog namespace at its :func:`persistent_store_path` and return the name."""
    store = persistent_store_path(spark, data_dir, job)
    name = f"growth_{_job_key(job, store)}"
    create_namespace(spark, name, store)
    return name


def _store_root(spark: SparkSession) -> str:
    if configured_root := spark.conf.get(STORE_SETTING, None):
        return configured_root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith("file:"):
        _warn_of_local_history(warehouse)
    return f"{warehouse}/growth_metrics"


@functools.cache
def _warn_of_local_history(warehouse: str) -> None:
    logger.warning("History lasts only as long as %s; set %s", warehouse, STORE_SETTING)


def _job_key(job: str, path: str) -> str:
    return f"{job}_{hashlib.sha256(str(path).encode()).hexdigest()[:10]}"
