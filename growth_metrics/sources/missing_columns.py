"""Detect Parquet files with missing columns.

Spark infers a table's schema from one of its files, and reads nulls where another file lacks a
column. A read schema can give each column a default for that case. Using sentinel defaults that
never occur in real data lets the executors distinguish a missing column from a null.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from growth_metrics.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    STRING,
    TIMESTAMP,
    MissingColumnError,
)

# Defaults for missing columns. Booleans have no unused value, so they must never be null.
_SENTINELS = {
    BIGINT: "-9223372036854770001L",
    DATE: "DATE '0001-02-03'",
    TIMESTAMP: "TIMESTAMP '0001-02-03 04:05:06.070809Z'",
    STRING: "'\x01missing column\x01'",
    BOOLEAN: "NULL",
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """The schema to read with, so that a missing column is filled with its marker."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _SENTINELS[f.dataType]}
            )
            for f in schema
        ]
    )


def check_files(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise if a file lacks a column. Parquet statistics let Spark skip most valid files."""
    df = spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
    if (
        error_row := df.filter(_any_column_missing(schema))
        .select(_missing_columns_message(schema))
        .first()
    ):
        raise MissingColumnError(error_row[0])


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Make a DataFrame or stream read with :func:`with_sentinel_defaults` fail on a sentinel.

    Referencing the input file name also stops later filters from being pushed below the check.
    """
    schema = df.schema
    checked = df.filter(
        F.when(
            _any_column_missing(schema), F.raise_error(_missing_columns_message(schema))
        ).isNull()
    )
    return checked.select(
        *(F.col(name).alias(name, metadata={}) for name in schema.names)
    )


def _is_column_missing(field: StructField) -> Column:
    return F.expr(f"{field.name} <=> {_SENTINELS[field.dataType]}")


def _any_column_missing(schema: StructType) -> Column:
    return functools.reduce(operator.or_, map(_is_column_missing, schema))


def _missing_columns_message(schema: StructType) -> Column:
    names = F.concat_ws(
        ", ", *(F.when(_is_column_missing(field), field.name) for field in schema)
    )
    return F.format_string("%s lacks the column(s) %s", F.input_file_name(), names)
