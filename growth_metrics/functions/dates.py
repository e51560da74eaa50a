"""Date arithmetic in UTC, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Length of each reporting grain as (months, days).
GRAIN_LENGTHS = {
    "day": (0, 1),
    "week": (0, 7),
    "month": (1, 0),
    "quarter": (3, 0),
    "year": (12, 0),
}


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date. A plain cast would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def day_range(start: Column | str, end: Column | str) -> Column:
    """Return all dates from ``start`` to ``end`` inclusive, or null if ``end`` is earlier."""
    return F.transform(
        _sequence_from_zero(F.datediff(end, start)), lambda n: F.date_add(start, n)
    )


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from ``start``'s month to ``end``'s, inclusive.

    The result is null if ``end`` falls in an earlier month.
    """
    offsets = _sequence_from_zero(calendar_months_between(start, end))
    return F.transform(offsets, lambda n: F.add_months(month_start(start), n))


def calendar_periods(date: Column | str, grains: Sequence[str]) -> Column:
    """Return the ``(grain, period_start, period_end)`` struct containing a date for each grain.

    Weeks start on Monday, and ``period_end`` is exclusive.
    """
    if not grains or not set(grains) <= GRAIN_LENGTHS.keys():
        raise ValueError(f"Choose grains from {', '.join(GRAIN_LENGTHS)}")
    date = F.col(date) if isinstance(date, str) else date
    return F.array(*(_period_struct(date, grain) for grain in dict.fromkeys(grains)))


def more_than_hours_apart(start: Column | str, end: Column | str, hours: int) -> Column:
    """Check whether ``end`` is more than ``hours`` after ``start``, at microsecond precision."""
    return (
        F.unix_micros(end) - F.unix_micros(start) > hours * SECONDS_PER_HOUR * 1_000_000
    )


def _period_struct(date: Column, grain: str) -> Column:
    months, days = GRAIN_LENGTHS[grain]
    start = date if grain == "day" else F.trunc(date, grain)
    end = F.add_months(start, months) if months else F.date_add(start, days)
    return F.struct(
        F.lit(grain).alias("grain"),
        start.alias("period_start"),
        end.alias("period_end"),
    )


def _sequence_from_zero(end: Column) -> Column:
    return F.when(end >= 0, F.sequence(F.lit(0), end))
