"""Helpers for running NumPy and Arrow code on executors in size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from growth_metrics.llm.frames import column, exclude_column_names
from growth_metrics.sources.file_system import resolve
from growth_metrics.sources.scratch import shared_folder

# Bytes of text processed at a time. Intermediate arrays use about twenty times as much memory.
SLICE_BYTES = 2 * 2**20
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield columns in ``schema`` order."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_group(batches: Batches) -> Batches:
        for columns in func(pa.Table.from_batches(batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: StructType,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default), followed by those ``func`` computes per text.

    ``func`` receives texts sanitized as in :func:`with_texts`. If the text column is kept, it is
    sent to Python only once and returned unchanged.
    """
    passthrough_cols = exclude_column_names(
        docs.columns if keep is None else keep, added_schema.names
    )
    keeps_text = "text" in passthrough_cols and ("text", "string") in docs.dtypes
    input_df = (
        _alias_by_position(docs, map(column, passthrough_cols))
        if keeps_text
        else with_texts(docs, passthrough_cols)
    )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        if keeps_text:
            text_index = passthrough_cols.index("text")
            batches = (
                batch.append_column("text", _sanitize_texts(batch[text_index]))
                for batch in batches
            )
        for *passthrough, texts in text_slices(batches):
            yield [*passthrough, *func(texts)]

    schema = StructType([*input_df.schema[: len(passthrough_cols)], *added_schema])
    return map_batches(input_df, process_partition, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def with_texts(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the input for :func:`text_slices`: the ``keep`` columns, followed by the text.

    Null texts become empty strings, and invalid UTF-8 bytes become U+FFFD.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return _alias_by_position(docs, [*map(column, keep), F.coalesce(text, F.lit(""))])


def text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield the columns of batch slices with at most ``max_bytes`` in their last column.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        for start, stop in batch_ranges_by_size(
            pc.binary_length(batch.columns[-1]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start).columns


def batch_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges totalling at most ``max_size``. An oversized item gets its own range."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + max_size,
                side="right",
            )
        )
        yield start, (start := max(stop, start + 1))


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _alias_by_position(df: DataFrame, columns: Iterable[Column]) -> DataFrame:
    """Alias columns by position so that caller-supplied names never collide or need quoting."""
    return df.select(*(col.alias(f"c{index}") for index, col in enumerate(columns)))


def _sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], texts.type
        )
    return texts


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and ship this library to executors.

    The default is small because each batch is buffered several times on its way to Python.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, 7 * SLICE_BYTES // 2)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to current and future executors, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # A package that isn't a directory came from an archive that spark-submit already distributed.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path, file_system = resolve(
        spark, f"{shared_folder(spark)}/code/{uuid.uuid4().hex}.zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(path).toString())
    _shipped_app_ids.add(sc.applicationId)
