"""Helpers for building small tables and comparing results."""

import inspect
import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from growth_metrics.schemas import TABLE_SCHEMAS
from growth_metrics.sources.batch_table import BatchTable
from growth_metrics.sources.tables import stream_table


class LandingZone:
    """A landing directory that simulates incremental file arrival for one table."""

    def __init__(self, spark, base_dir, name="usage_events"):
        self.spark = spark
        self.name = name
        self.numbers = count()
        self.data_dir = base_dir / "data"
        self.files = self.data_dir / f"{name}.parquet"
        self.files.mkdir(parents=True)

    def deliver(self, rows):
        staging_path = self.files / "_unfinished"
        pq.write_table(make_arrow_table(self.name, rows), staging_path)
        return staging_path.rename(
            self.files / f"delivery-{next(self.numbers)}.parquet"
        )

    def stream(self, **options):
        return stream_table(self.spark, self.data_dir, self.name, **options)


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def day(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def parse_utc_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text).replace(tzinfo=UTC) if text else None


def customer(
    customerid, signup="2025-01-01", channel="PPC", subscribed=None, cancelled=None
):
    """Build a ``customers_raw`` row."""
    return customerid, day(signup), channel, day(subscribed), day(cancelled)


def make_event(
    event_id, customerid, event_time, action=1, count=1, received=None, product=None
):
    """Build a ``usage_events`` row. ``received`` defaults to the event time."""
    timestamps = parse_utc_timestamp(event_time), parse_utc_timestamp(
        received or event_time
    )
    return event_id, customerid, action, product, count, *timestamps


def write_csv(path: Path, header: str, rows: Iterable[Sequence]) -> str:
    """Write rows to a CSV file. Values must not require quoting."""
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(path)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's DuckDB reference SQL from its module, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_concurrently(jobs: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run small Spark jobs in a thread pool. Exceptions are raised by ``Future.result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(job) for key, job in jobs.items()}


@contextmanager
def stopping_before_write_to(table_folder: str) -> Iterator[None]:
    """Inject a failure before an append to the given table and assert that the job raises it."""
    original_append = BatchTable.append

    def fail_or_append(table: BatchTable, batch_id: int, df: DataFrame) -> None:
        if table.path.endswith(f"/{table_folder}"):
            raise ConnectionError("stopped on purpose")
        original_append(table, batch_id, df)

    with patch.object(BatchTable, "append", fail_or_append):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as plain tuples. Converting through Arrow keeps timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [tuple(map(_in_utc, row)) for row in result]


def get_final_plan(df: DataFrame) -> str:
    """Return the executed physical plan, excluding the AQE initial plan sections."""
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict()


def assert_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that two results contain the same rows, including duplicates."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def _in_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors can't reorder otherwise distinct rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
