"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.sources.file_system import resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
# Paths allocated by this process and not yet deleted. No other path is ever deleted.
_own_paths: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The library's place in the folder that the session names in ``spark.checkpoint.dir``.

    A temporary folder stands in only if the setting is unset and Spark runs on this one machine.
    """
    context = spark.sparkContext
    base_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not base_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = _single_machine_folder()
    return f"{base_dir.rstrip('/')}/growth_metrics"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path in this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{shared_folder(spark)}/scratch/{app_id}/{purpose}-{uuid.uuid4().hex}"
    _own_paths.add(path)
    return path


def release_scratch(spark: SparkSession) -> None:
    """Delete all of this process's scratch tables, invalidating DataFrames that read them."""
    for path in list(_own_paths):
        _remove(spark, path)


def materialize(
    df: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. It also has accurate size statistics, so
    Spark broadcasts it in a later join only if it really is small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    if cleanup := _cleanup.get():
        cleanup.callback(_remove, spark, path)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote within this context.

    Use it for steps whose results are written or collected by then. It also works as a decorator.
    Outside it, tables remain until :func:`release_scratch`, as a DataFrame may still read them.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def _remove(spark: SparkSession, own_path: str) -> None:
    hadoop_path, file_system = resolve(spark, own_path)
    file_system.delete(hadoop_path, True)
    _own_paths.discard(own_path)


@functools.cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="growth-metrics-")
