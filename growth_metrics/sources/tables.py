"""Input tables stored at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from growth_metrics.schemas import TABLE_SCHEMAS, conform_schema
from growth_metrics.sources.missing_columns import (
    check_files,
    with_sentinel_defaults,
    fail_on_missing_columns,
)

# Input limit per micro-batch, so that a backlog is processed and committed incrementally.
BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in its canonical schema, raising if any file lacks a column."""
    path = table_path(data_dir, name)
    table = conform_schema(spark.read.parquet(path), TABLE_SCHEMAS[name])
    if len(table.inputFiles()) > 1:
        check_files(spark, path, TABLE_SCHEMAS[name])
    return table


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and new files using its canonical schema.

    A file that lacks a column fails its micro-batch before anything is committed.
    """
    if (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .inputFiles()
    ):
        conform_schema(
            spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name]
        )
    # The file source requires a directory or a glob. A glob also matches a single-file table.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = file_stream(spark).schema(with_sentinel_defaults(TABLE_SCHEMAS[name]))
    return fail_on_missing_columns(
        reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of age.

    By default, Spark silently skips files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's coefficients.

    Using Arrow gives Spark a relation of known size and avoids starting a Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
