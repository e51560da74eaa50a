"""Namespaces, tables and views in the session's catalog."""

import re
import uuid
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from growth_metrics.concurrency import run_concurrently
from growth_metrics.sources.batch_table import BatchTable
from growth_metrics.sources.file_system import absolute_path


def quote_identifier(*parts: str) -> str:
    """Quote a multipart identifier, allowing only letters, digits and underscores in each part."""
    names = [name for part in parts for name in part.split(".")]
    if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in names):
        raise ValueError(f"Not a valid catalog name: {'.'.join(parts)!r}")
    return ".".join(f"`{name}`" for name in names)


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist, by default in the session's warehouse folder."""
    location_clause = (
        f" LOCATION {_quote_literal(absolute_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}{location_clause}"
    )


def replace_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Replace a table's contents with ``df`` and return the stored table."""
    return replace_tables(namespace, {name: df})[0]


def replace_tables(
    namespace: str, dfs_by_name: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Replace the named tables together and return the stored tables.

    Data is written to new folders, and table locations are updated only after all writes finish.
    Readers see either the old or the new data, and a failed write leaves every existing table
    usable. Previous folders are retained for readers that may still be using them.
    """
    spark = next(iter(dfs_by_name.values())).sparkSession
    tables = [quote_identifier(namespace, name) for name in dfs_by_name]
    create_namespace(spark, namespace)
    namespace_path = unquote(
        spark.catalog.getDatabase(quote_identifier(namespace)).locationUri
    )
    folders = {
        name: f"{namespace_path}/{name}_loads/{uuid.uuid4().hex}"
        for name in dfs_by_name
    }
    run_concurrently(
        spark,
        *(partial(dfs_by_name[n].write.parquet, path) for n, path in folders.items()),
    )
    for name, df in dfs_by_name.items():
        register_external_table(spark, namespace, name, folders[name], df.schema)
    return list(map(spark.table, tables))


def register_external_table(
    spark: SparkSession, namespace: str, name: str, path: str, schema: StructType
) -> None:
    """Register existing Parquet data as an external table, without copying or deleting files."""
    table = quote_identifier(namespace, name)
    location = _quote_literal(absolute_path(spark, path))
    if spark.catalog.tableExists(table):
        if spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            return
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} has other columns and isn't an external table")
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} ({_columns_ddl(schema)}) USING parquet LOCATION {location}"
    )


def register_batches(batch_table: BatchTable, namespace: str, name: str) -> str:
    """Register a batch table's folders as partitions of a catalog table, without copying them.

    Returns a SQL subquery that selects the unmerged rows from only the current folders.
    """
    spark = batch_table.spark
    table = quote_identifier(namespace, name)
    location = _quote_literal(absolute_path(spark, batch_table.path))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_columns_ddl(batch_table.schema)}, folder STRING) "
        f"USING parquet PARTITIONED BY (folder) LOCATION {location}"
    )
    folders = {
        _quote_literal(path.rpartition("=")[2]): _quote_literal(path)
        for path in batch_table.folders()
    }
    partitions = (
        f"PARTITION (folder = {key}) LOCATION {path}" for key, path in folders.items()
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
    return f"(SELECT * FROM {table} WHERE folder IN ({', '.join(folders)}))"


def replace_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Create or replace a persistent view that every user of the catalog can read."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(namespace, name)} AS {query}")


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )


def _quote_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
