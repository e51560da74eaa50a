"""Readers for the customer and usage CSV exports.

Fields are comma-separated, optionally double-quoted with inner quotes doubled, and never trimmed.
An empty field is null. Line 1 is the header, and empty lines are skipped. A malformed line
suggests a corrupt export, so its whole file is rejected; the other files are still read.

Files are scanned twice, to validate and then to load them, so they must not change in between.
Valid lines are not shuffled or copied to scratch storage.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growth_metrics.definitions import UNKNOWN
from growth_metrics.functions.csv_fields import parse_as, split_fields, unquote
from growth_metrics.functions.measures import FAIL, status
from growth_metrics.operators.copies import collapse_duplicates, expand_duplicates
from growth_metrics.operators.joins import look_up
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.schemas import (
    BIGINT,
    CUSTOMERS_SCHEMA,
    STRING,
    USAGE_SCHEMA,
    build_schema,
)
from growth_metrics.sources import text_files
from growth_metrics.sources.file_system import unread_files
from growth_metrics.sources.scratch import materialize, scratch_path
from growth_metrics.sources.tables import local_table

logger = logging.getLogger(__name__)

# Header spellings of the usage export that differ from the canonical column names.
USAGE_HEADER_ALIASES = {"CUSTOMERID": "customerid"}

FILE_REPORT_SCHEMA = build_schema(
    file_name=STRING,
    data_lines=BIGINT,
    malformed_lines=BIGINT,
    first_malformed_line=BIGINT,
    loaded_rows=BIGINT,
    status=STRING,
    refusal=STRING,
)

# Takes the number of files read and returns (path, reason) for each skipped file.
UnreadFilesFn = Callable[[int], Iterable[tuple[str, str]]]


@dataclass(frozen=True)
class Export:
    """The ``rows`` of the accepted files, and a validation report on all ``files``.

    The report follows ``FILE_REPORT_SCHEMA``; ``refusal`` holds the rejection reason.
    """

    rows: DataFrame
    files: DataFrame

    @property
    def refused(self) -> DataFrame:
        """The report rows for rejected files."""
        return self.files.filter(F.col("refusal").isNotNull())


def read_customers_csv(spark: SparkSession, path: str) -> Export:
    """Read customer files strictly, mapping columns by position because header names vary."""
    return read_by_position(CUSTOMERS_SCHEMA, *_scan_files(spark, path))


def read_usage_csv(spark: SparkSession, path: str) -> Export:
    """Read usage files strictly, mapping their three integer columns by position."""
    return read_by_position(USAGE_SCHEMA, *_scan_files(spark, path))


def read_customers_lenient(spark: SparkSession, path: str) -> Export:
    """Read customer files for the retention study.

    An unparseable cancellation date becomes null instead of rejecting the file, and a missing
    channel becomes ``Unknown``. Other channels stay exactly as written.
    """
    export = read_by_position(
        CUSTOMERS_SCHEMA, *_scan_files(spark, path), lenient={"cancel_date"}
    )
    return replace(export, rows=export.rows.fillna({"channel": UNKNOWN}))


def read_usage_by_header(spark: SparkSession, path: str) -> Export:
    """Read usage files by header name, in any column order, dropping extra columns."""
    return read_by_header(USAGE_SCHEMA, *_scan_files(spark, path), USAGE_HEADER_ALIASES)


def read_by_position(
    schema: StructType,
    lines: DataFrame,
    list_unread_files: UnreadFilesFn = lambda files_read: (),
    lenient: Collection[str] = (),
) -> Export:
    """Parse lines from ``scan_text`` into ``schema`` by field position, ignoring header names.

    An unparseable value in a ``lenient`` column becomes null instead of rejecting its file.
    """
    return _load_valid_files(
        _parse_by_position(lines, schema, lenient), schema, list_unread_files
    )


def read_by_header(
    schema: StructType,
    lines: DataFrame,
    list_unread_files: UnreadFilesFn,
    aliases: Mapping[str, str],
) -> Export:
    """Parse lines from ``scan_text`` into ``schema`` using the names in each file's header.

    A file is rejected unless its header contains every column exactly once.
    """
    fields = split_fields(F.regexp_replace("header", "^\N{BYTE ORDER MARK}", ""))
    field_indices = [
        (F.array_position("names", name) - 1).cast("int") for name in schema.names
    ]
    layouts = (
        _extract_headers(lines)
        .withColumn(
            "names",
            F.transform(
                fields, lambda field: _resolve_column_alias(unquote(field), aliases)
            ),
        )
        .select(
            F.explode("paths").alias("file_path"),
            F.array_size("names").alias("width"),
            F.array(*field_indices).alias("places"),
            _header_errors(F.col("names"), schema).alias("header_faults"),
        )
    )
    lines_with_layout = look_up(lines, materialize(layouts, "headers"), "file_path")
    return _load_valid_files(
        _parse_lines(lines_with_layout, schema), schema, list_unread_files
    )


def audit_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the strict validation report for numbered lines without loading them."""
    is_data = F.expr("line_no != 1 AND NOT is_empty")
    is_malformed = is_data & ~F.col("is_sound")
    by_file = _parse_by_position(lines, schema).groupBy("file_name", "header_faults")
    counts = by_file.agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_malformed).alias("malformed_lines"),
        F.min(F.when(is_malformed, F.col("line_no"))).alias("first_malformed_line"),
    )
    return _judge(counts).select(*FILE_REPORT_SCHEMA.names)


def _scan_files(spark: SparkSession, path: str) -> tuple[DataFrame, UnreadFilesFn]:
    return text_files.scan_text(spark.read, path), partial(unread_files, spark, path)


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file, with line 1 as ``header`` and the ``paths`` of its part files.

    Keep both in one aggregation. With ``collect_set``, Spark buffers one line per file as it reads;
    for ``min_by`` of a string alone, it would sort all the lines first.
    """
    position = F.when(text_files.is_first_split(), F.monotonically_increasing_id())
    return (
        lines.filter("file_block_start = 0")
        .withColumn("position", position)
        .groupBy(text_files.file_name())
        .agg(
            F.min_by("line_text", "position").alias("header"),
            F.collect_set("file_path").alias("paths"),
        )
    )


def _parse_by_position(
    lines: DataFrame, schema: StructType, lenient: Collection[str] = ()
) -> DataFrame:
    layout = {
        "width": len(schema),
        "places": list(range(len(schema))),
        "header_faults": "",
    }
    return _parse_lines(
        lines.withColumns({k: F.lit(v) for k, v in layout.items()}), schema, lenient
    )


def _parse_lines(
    lines: DataFrame, schema: StructType, lenient: Collection[str] = ()
) -> DataFrame:
    """Parse ``line_text`` into the typed columns of ``schema``, plus ``is_empty`` and ``is_sound``.

    Each line must carry its file's field count (``width``) and required field indices (``places``).
    """
    text_columns = {
        f"{name}_text": unquote(F.get("fields", F.col("places")[index]))
        for index, name in enumerate(schema.names)
    }
    typed_columns = {
        f.name: parse_as(F.col(f"{f.name}_text"), f.dataType) for f in schema
    }
    is_valid = F.array_size("fields").eqNullSafe(F.col("width"))
    for name in schema.names:
        if name not in lenient:
            is_valid &= F.isnotnull(name) | F.isnull(f"{name}_text")
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumns({"is_empty": F.col("line_text") == "", "is_sound": is_valid})
        .drop("width", "places", "fields", *text_columns)
    )


def _judge(counts: DataFrame) -> DataFrame:
    malformed_message = F.format_string(
        "%d malformed line(s), the first at line %d",
        "malformed_lines",
        "first_malformed_line",
    )
    rejection_reason = F.when(
        F.col("header_faults") != "", F.col("header_faults")
    ).when(F.col("malformed_lines") > 0, malformed_message)
    loaded_rows = F.when(rejection_reason.isNull(), F.col("data_lines")).otherwise(0)
    result_columns = {
        "loaded_rows": loaded_rows,
        "status": status(loaded_rows > 0),
        "refusal": rejection_reason,
    }
    return counts.withColumns(result_columns)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Aggregate line counts per input split.

    A task reads a split in order, so the minimum ``position`` identifies its first line.
    ``header_hash`` is set if the split begins with a header that also parses as a valid data line.
    """
    split_keys = ["file_path", "file_block_start", "header_faults"]
    invalid_position = F.when(
        ~F.col("is_empty") & ~F.col("is_sound"), F.col("position")
    )
    groups = lines.groupBy(*split_keys, invalid_position.alias("unsound_at")).agg(
        F.min("position").alias("first"),
        F.count("*").alias("size"),
        F.count("line_hash").alias("filled"),
        F.min_by("line_hash", "position").alias("first_hash"),
    )
    line_offset = F.col("first") - F.min("first").over(Window.partitionBy(*split_keys))
    has_header = text_files.is_first_split() & (F.col("place") == 0)
    malformed_offset = F.when(F.isnotnull("unsound_at") & ~has_header, F.col("place"))
    header_hash = F.when(has_header, F.col("first_hash"))
    return (
        groups.withColumn("place", line_offset)
        .groupBy(*split_keys)
        .agg(
            F.sum("size").alias("size"),
            (F.sum("filled") - F.count(header_hash)).alias("data_lines"),
            F.count(malformed_offset).alias("malformed_lines"),
            F.min(malformed_offset).alias("malformed_place"),
            F.max(F.when(F.isnull("unsound_at"), header_hash)).alias("header_hash"),
        )
    )


def _summarize_files(splits: DataFrame) -> DataFrame:
    """Aggregate splits per file, deriving line numbers from offsets and cumulative split sizes."""
    running_window = Window.partitionBy("file_name", "file_path").orderBy(
        "file_block_start"
    )
    first_line = (
        text_files.first_line_of_piece()
        + F.sum("size").over(running_window)
        - F.col("size")
    )
    return (
        splits.withColumn("file_name", text_files.file_name())
        .repartition("file_name")
        .withColumn("first_line", first_line)
        .groupBy("file_name", "header_faults")
        .agg(
            F.sum("data_lines").alias("data_lines"),
            F.sum("malformed_lines").alias("malformed_lines"),
            F.min(F.col("first_line") + F.col("malformed_place")).alias(
                "first_malformed_line"
            ),
            F.max("header_hash").alias("header_hash"),
            F.collect_set("file_path").alias("paths"),
        )
    )


def _load_valid_files(
    parsed: DataFrame, schema: StructType, list_unread_files: UnreadFilesFn
) -> Export:
    """Validate every file, write the report, and return it with the rows of the accepted files."""
    spark = parsed.sparkSession
    line_hash = F.when(~F.col("is_empty"), F.xxhash64("line_text"))
    position = F.monotonically_increasing_id()
    lines = parsed.withColumns({"position": position, "line_hash": line_hash})

    observation = Observation()
    path = scratch_path(spark, "file-report")
    report = _judge(_summarize_files(_summarize_splits(lines))).observe(
        observation,
        F.zeroifnull(F.sum(F.size("paths"))).alias("paths"),
        F.count("header_hash").alias("sound_headers"),
        F.count("refusal").alias("refused"),
        F.min(F.concat("file_name", F.lit(": "), "refusal")).alias("example"),
    )
    report.write.parquet(path)
    metrics = observation.get
    if skipped := [
        (name, 0, 0, None, 0, FAIL, reason)
        for name, reason in list_unread_files(metrics["paths"])
    ]:
        local_table(spark, skipped, FILE_REPORT_SCHEMA).write.mode("append").parquet(
            path
        )
    if rejected_count := metrics["refused"] + len(skipped):
        example = metrics["example"] or skipped[0][0]
        logger.warning(
            "Refused %d file(s), such as %s. All are in %s",
            rejected_count,
            example,
            path,
        )
    files = spark.read.schema(report.schema).parquet(path)

    # In an accepted file only the header can be invalid, so most headers are dropped without a join.
    # A plain filter would be pushed below the parsing and repeat it for every field reference.
    rows = lines.selectExpr(
        "*", "explode(if(is_sound AND NOT is_empty, array(1), NULL)) AS kept"
    )
    if metrics["refused"] or metrics["sound_headers"]:
        flagged_files = files.filter("refusal IS NOT NULL OR header_hash IS NOT NULL")
        flagged_files = flagged_files.select(
            F.explode("paths").alias("file_path"), "refusal", "header_hash"
        )
        rows = look_up(rows, flagged_files, "file_path").filter("refusal IS NULL")
    if metrics["sound_headers"]:
        rows = _drop_header_rows(rows, schema)
    return Export(rows.select(*schema.names), files.select(*FILE_REPORT_SCHEMA.names))


def _drop_header_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """Drop one occurrence of each file's header, keeping any data rows identical to it."""
    matches_header = F.col("line_hash").eqNullSafe(F.col("header_hash"))
    matching = rows.filter(matches_header).select(
        text_files.file_name().alias("file"), *schema.names
    )
    remaining = collapse_duplicates(matching).withColumn(
        "row_count", F.col("row_count") - 1
    )
    return union_by_name(
        [
            rows.filter(~matches_header),
            expand_duplicates(remaining.filter("row_count > 0")),
        ]
    )


def _resolve_column_alias(name: Column, aliases: Mapping[str, str]) -> Column:
    renamed = [F.when(name == alias, canonical) for alias, canonical in aliases.items()]
    return F.coalesce(*renamed, name)


def _header_errors(names: Column, schema: StructType) -> Column:
    """Describe a header's missing and duplicate columns, or return an empty string if it is valid."""

    def column_error(column_name: str) -> Column:
        occurrences = F.array_size(F.filter(names, lambda name: name == column_name))
        return (
            F.when(occurrences == 1, None)
            .when(occurrences > 1, f"repeated column {column_name}")
            .otherwise(f"missing column {column_name}")
        )

    return F.concat_ws(", ", *map(column_error, schema.names))
