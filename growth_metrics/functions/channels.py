"""Reporting labels for marketing channels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from growth_metrics.definitions import UNKNOWN

# Leading or trailing Unicode whitespace. The lookbehind avoids rescanning long interior runs.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

# initcap uses title case, which differs from uppercase for some non-ASCII letters. When a letter
# uppercases to several characters, as U+00DF does, only the first stays uppercase.
_CAPITALIZE_WORD_SQL = """concat(
    left(upper(left(word, 1)), 1),
    lower(substr(upper(left(word, 1)), 2)),
    substr(lower(word), length(lower(left(word, 1))) + 1))"""


def channel_label_sql(column: str) -> str:
    """Return the SQL expression for :func:`normalize_channel`, for use in view definitions."""
    trimmed = f"regexp_replace({column}, r'{_TRIM_PATTERN}', '')"
    unicode_titled = f"array_join(transform(split({trimmed}, ' '), word -> {_CAPITALIZE_WORD_SQL}), ' ')"
    titled = f"if(length({column}) = octet_length({column}), initcap({trimmed}), {unicode_titled})"
    return f"if({column} RLIKE r'(?U)\\S', {titled}, '{UNKNOWN}')"


def normalize_channel(column: str = "channel") -> Column:
    """Trim and title-case a channel (`` PPC `` to ``Ppc``); map null or blank to ``Unknown``."""
    return F.expr(channel_label_sql(column))
