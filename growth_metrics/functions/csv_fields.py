"""Strict CSV field parsing.

Spark's CSV reader repairs stray quotes, and its casts accept padded numbers and partial dates.
Use these stricter expressions when a load must reject such input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from growth_metrics.schemas import BIGINT, DATE, STRING

# Possessive quantifiers never backtrack, so matching takes linear time even on malformed lines.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_TYPE_PATTERNS = {
    BIGINT: r"\A-?[0-9]++\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null on an unclosed or stray quote."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes; return null for an empty field."""
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def parse_as(text: Column, dtype: DataType) -> Column:
    """Parse text as a string, 64-bit integer or ``yyyy-MM-dd`` date; return null if invalid."""
    return (
        text
        if dtype == STRING
        else F.when(text.rlike(_TYPE_PATTERNS[dtype]), text.try_cast(dtype))
    )
