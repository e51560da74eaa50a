"""Read text files as lines, and restore them from ``file_name``, ``line_no`` and ``line_text``.

A logical file is either a plain file or, when too large for one task to write, a directory of
consecutive part files at ``<file>/first_line=<n>/<part>``. Both are read in parallel splits.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

LINES_PER_PIECE = 500_000

_PIECE_SUFFIX = r"/first_line=([0-9]+)/[^/]+$"


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines with their source file path and split offset, stripping LF or CRLF endings."""
    text = reader.text(str(path), lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    return text.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def file_name() -> Column:
    """Return the logical file of a :func:`scan_text` row: its path, or the directory of its parts."""
    return F.regexp_replace("file_path", _PIECE_SUFFIX, "")


def first_line_of_piece() -> Column:
    """Return the line number at which a row's part file starts, or 1 for a plain file."""
    return F.coalesce(
        F.regexp_extract("file_path", _PIECE_SUFFIX, 1).try_cast("bigint"), F.lit(1)
    )


def is_first_split() -> Column:
    """Return whether a row comes from the split that begins with line 1 of its logical file."""
    return (F.col("file_block_start") == 0) & (first_line_of_piece() == 1)


def archived_name(path: Column) -> Column:
    """Recover the file name passed to :func:`write_lines`, undoing URI and partition escaping."""

    def unescape(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    return unescape(unescape(F.substring_index(path, "/file_name=", -1)))


def write_lines(
    lines: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_PIECE
) -> None:
    """Restore a table of numbered lines to text files in a new ``output_dir``.

    Files are written in parts, so no task gets more than ``lines_per_piece`` lines of one file.
    Gaps in the numbering are padded with empty lines to preserve line numbers.
    """
    line_no = F.col("line_no")
    partition_cols = ["file_name", "first_line"]
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy(*partition_cols).orderBy(line_no)
    )
    gap = line_no - F.coalesce(prev_line_no + 1, F.col("first_line"))
    (
        lines.withColumn(
            "first_line", line_no - F.pmod(line_no - 1, F.lit(lines_per_piece))
        )
        .withColumn(
            "text", F.concat(F.repeat(F.lit("\r\n"), gap.cast("int")), "line_text")
        )
        .sortWithinPartitions(*partition_cols, line_no)
        .select(*partition_cols, "text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .text(output_dir, lineSep="\r\n")
    )
