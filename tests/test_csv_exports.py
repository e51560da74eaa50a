"""Tests for reading CSV exports from disk. All file contents, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random

from pyspark.sql import functions as F

from growth_metrics.functions.csv_fields import split_fields, unquote
from growth_metrics.schemas import CUSTOMERS_SCHEMA, USAGE_SCHEMA
from growth_metrics.sources import csv_exports
from growth_metrics.sources.text_files import scan_text, write_lines
from tests.odd_data import MALFORMED_CUSTOMER_LINES, MALFORMED_USAGE_LINES
from tests.support import assert_rows, customer, get_final_plan, write_csv

USAGE_HEADER = "CUSTOMERID,action_type_id,total_usage"
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "1",
}


def write_files(directory, **contents):
    for name, text in contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def collect_rejection_reasons(export) -> dict[str, str]:
    return {
        row.file_name.split("/")[-1]: row.refusal for row in export.refused.collect()
    }


def test_fields_round_trip_from_python_csv_writer(table):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a,"\\ é\t', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    lines = []
    for line_no, record in enumerate(records):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(record)
        lines.append(("file", line_no, buffer.getvalue().removesuffix("\n")))

    fields = F.transform(split_fields(F.col("line_text")), unquote)
    assert_rows(
        table("usage_csv_lines", lines).select("line_no", fields),
        [
            (line_no, [field or None for field in record])
            for line_no, record in enumerate(records)
        ],
    )


def test_audit_detects_all_malformed_line_variants(table):
    for schema, bad_lines in (
        (CUSTOMERS_SCHEMA, MALFORMED_CUSTOMER_LINES),
        (USAGE_SCHEMA, MALFORMED_USAGE_LINES),
    ):
        bad_lines = [*bad_lines, '"' + 'a"",' * 200_000]
        lines_df = table(
            "usage_csv_lines", [(str(n), 2, text) for n, text in enumerate(bad_lines)]
        )
        audit_df = csv_exports.audit_by_position(lines_df, schema).drop(
            "file_name", "refusal"
        )
        assert_rows(audit_df, [(1, 1, 2, 0, "FAIL")] * len(bad_lines))


def test_rejects_only_files_with_malformed_lines(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path,
        good=f"{USAGE_HEADER}\r\n1,1,5\r\n\r\n1,1,5\r\n,,",
        bad=f"{USAGE_HEADER}\n2,1,5\n\n2,1,many\n2,1\n",
        bare=USAGE_HEADER,
    )
    export = csv_exports.read_usage_csv(spark, input_dir)
    assert_rows(export.rows, [(1, 1, 5), (1, 1, 5), (None, None, None)])
    assert collect_rejection_reasons(export) == {
        "bad.csv": "2 malformed line(s), the first at line 4"
    }
    assert "bad.csv" in caplog.text
    assert_rows(
        export.files.select("loaded_rows", "status"), [(3, "PASS"), *[(0, "FAIL")] * 2]
    )


def test_scan_splits_each_line_once(spark, tmp_path):
    export = csv_exports.read_usage_csv(
        spark, write_files(tmp_path, good="header\n1,1,1\n")
    )
    assert get_final_plan(export.rows).count("split(") == 1


def test_only_first_line_is_skipped_as_header_regardless_of_content(spark, tmp_path):
    input_dir = write_files(tmp_path, numeric="1,1,1\n1,1,1\n", blank="\n2,2,2\n")
    assert_rows(
        csv_exports.read_usage_csv(spark, input_dir).rows, [(1, 1, 1), (2, 2, 2)]
    )


def test_rows_and_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, with_settings
):
    rows = [(n, n % 7, n * n) for n in range(400)]
    write_csv(tmp_path / "long.csv", "0,0,0", rows)
    write_csv(
        tmp_path / "torn.csv", USAGE_HEADER, [*rows[:330], ("torn",), *rows[330:]]
    )
    with with_settings(SMALL_SPLIT_CONF):
        assert (
            scan_text(spark.read, tmp_path)
            .select("file_block_start")
            .distinct()
            .count()
            > 5
        )
        export = csv_exports.read_usage_csv(spark, str(tmp_path))
    assert_rows(export.rows, rows)
    assert collect_rejection_reasons(export) == {
        "torn.csv": "1 malformed line(s), the first at line 332"
    }


def test_compressed_and_same_named_nested_files_are_read_separately(spark, tmp_path):
    write_csv(tmp_path / "monday" / "usage.csv", USAGE_HEADER, [(1, 1, 1)])
    write_csv(tmp_path / "tuesday" / "usage.csv", USAGE_HEADER, [(2, 2, "two")])
    (tmp_path / "old.csv.gz").write_bytes(
        gzip.compress(f"{USAGE_HEADER}\n3,3,3\n".encode())
    )
    assert_rows(
        csv_exports.read_usage_csv(spark, str(tmp_path)).rows, [(1, 1, 1), (3, 3, 3)]
    )


def test_lenient_reader_tolerates_only_invalid_cancellation_dates(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        forgiven='header\n1,2025-01-01,,2025-01-02,soon\n2,2025-01-01," ",,2025-02-30\n',
        refused="header\n3,2025-01-01,PPC,soon,\n",
    )
    export = csv_exports.read_customers_lenient(spark, input_dir)
    assert_rows(
        export.rows,
        [
            customer(1, channel="Unknown", subscribed="2025-01-02"),
            customer(2, channel=" "),
        ],
    )
    assert list(collect_rejection_reasons(export)) == ["refused.csv"]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        usual=f"\N{BYTE ORDER MARK}{USAGE_HEADER}\n1,2,3\n",
        shuffled='total_usage,"note",customerid,action_type_id\n6,"a, b",4,5\n',
        short="CUSTOMERID,action_type_id\n7,8\n",
        doubled=f"customerid,{USAGE_HEADER}\n1,1,2,3\n",
        ragged=f"{USAGE_HEADER},note\n1,2,3\n",
    )
    export = csv_exports.read_usage_by_header(spark, input_dir)
    assert_rows(export.rows, [(1, 2, 3), (4, 5, 6)])
    assert collect_rejection_reasons(export) == {
        "short.csv": "missing column total_usage",
        "doubled.csv": "repeated column customerid",
        "ragged.csv": "1 malformed line(s), the first at line 2",
    }


def test_lines_round_trip_through_part_files(spark, table, tmp_path):
    lines = [("a.csv", n, f"line {n}\r" * (n % 3 + 1)) for n in range(2, 40) if n % 7]
    lines += [("_b.csv", 1, "é")]
    shuffled_df = table("usage_csv_lines", random.Random(0).sample(lines, len(lines)))
    write_lines(shuffled_df, str(tmp_path / "files"), lines_per_piece=10)
    assert len(list(tmp_path.rglob("part-*"))) == 5

    actual = [
        (part_file.parts[-3].removeprefix("file_name="), line_no, text)
        for part_file in tmp_path.rglob("part-*")
        for line_no, text in enumerate(
            part_file.read_bytes().decode().split("\r\n"),
            int(part_file.parts[-2].partition("=")[2]),
        )
        if text
    ]
    assert_rows(actual, lines)


def test_multipart_file_has_one_header_and_continuous_line_numbers(
    spark, table, tmp_path
):
    lines = [("sound.csv", n, "1,1,1") for n in range(1, 30)]
    lines += [
        ("torn.csv", n, "torn" if n in (1, 21, 25) else "2,2,2") for n in range(1, 30)
    ]
    write_lines(
        table("usage_csv_lines", lines), str(tmp_path / "files"), lines_per_piece=10
    )
    export = csv_exports.read_usage_csv(spark, str(tmp_path / "files"))
    assert_rows(export.rows, [(1, 1, 1)] * 28)
    assert collect_rejection_reasons(export) == {
        "file_name=torn.csv": "2 malformed line(s), the first at line 21"
    }


def test_all_part_files_use_header_from_first_part(spark, table, tmp_path):
    header = "total_usage,customerid,action_type_id"
    lines = [("whole.csv", n, header if n == 1 else f"{n},1,2") for n in range(1, 30)]
    lines += [("headless.csv", 11, header), ("headless.csv", 12, "3,3,3")]
    write_lines(
        table("usage_csv_lines", lines), str(tmp_path / "files"), lines_per_piece=10
    )
    export = csv_exports.read_usage_by_header(spark, str(tmp_path / "files"))
    assert_rows(export.rows, [(1, 2, n) for n in range(2, 30)])
    expected_reason = ", ".join(f"missing column {name}" for name in USAGE_SCHEMA.names)
    assert collect_rejection_reasons(export) == {
        "file_name=headless.csv": expected_reason
    }


def test_hidden_and_empty_files_skipped_by_spark_are_reported(spark, tmp_path):
    input_dir = write_files(
        tmp_path, good="header\n1,1,1\n", _late="header\n2,2,2\n", hollow=""
    )
    (tmp_path / "_SUCCESS").touch()
    export = csv_exports.read_usage_csv(spark, input_dir)
    assert_rows(export.rows, [(1, 1, 1)])
    assert collect_rejection_reasons(export) == {
        "_late.csv": "hidden name",
        "hollow.csv": "empty file",
    }
