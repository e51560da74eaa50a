"""Tests for the CLI, using the shared test SparkSession."""

import pytest

from growth_metrics.cli import main
from growth_metrics.models.logistic import AdoptionModel
from growth_metrics.queries import all_queries
from tests.support import assert_rows, day, collect_single_row, write_csv, write_tables
from tests.worked_example import CUSTOMERS, USAGE


@pytest.fixture
def data(tmp_path):
    return [
        "--data",
        write_tables(tmp_path, {"customers_raw": CUSTOMERS, "usage_raw": USAGE}),
    ]


@pytest.fixture
def exports(tmp_path):
    header = "CUSTOMERID,action_type_id,total_usage"
    return [
        *("--customers", write_csv(tmp_path / "customers.csv", "header", CUSTOMERS)),
        *("--usage", write_csv(tmp_path / "landing" / "usage.csv", header, USAGE)),
    ]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_parquet_output(spark, tmp_path, data):
    main(["query", "kpi_churn", *data, "--output", str(tmp_path / "out")], spark)
    output_df = spark.read.parquet(str(tmp_path / "out" / "kpi_churn"))
    assert_rows(output_df, [(6, 3, 0.5, 1, 1 / 6, 3)])


def test_refresh_applies_metric_definition_overrides(spark, exports, capsys):
    main(
        ["refresh", *exports, "--namespace", "from_cli", "--early-churn-days", "45"],
        spark,
    )
    assert "unmatched_usage_key_rate" in capsys.readouterr().out
    assert (
        collect_single_row(spark.table("from_cli.kpi_churn"))["early_churn_customers"]
        == 2
    )


def test_all_or_nothing_refresh_exits_on_rejected_file(
    spark, tmp_path, exports, capsys
):
    write_csv(tmp_path / "customers.csv", "header", [("torn",)])
    with pytest.raises(SystemExit, match="customers has 1 refused"):
        main(
            ["refresh", *exports, "--namespace", "cli_stopped", "--all-or-nothing"],
            spark,
        )
    assert "1 malformed line(s)" in capsys.readouterr().out
    assert not spark.catalog.tableExists("cli_stopped.usage_raw")


def test_report_pages_are_published_and_printed(spark, data, capsys):
    main(["pages", *data, "--namespace", "cli_pages"], spark)
    assert "median_days_to_convert" in capsys.readouterr().out


def test_dashboard_prints_metrics_for_selected_channels(spark, data, capsys):
    main(
        ["dashboard", *data, "--namespace", "cli_dashboard", "--channels", "Seo"], spark
    )
    options_output, metrics_output = capsys.readouterr().out.split("figures")
    assert (
        "Ppc" in options_output
        and "Seo" in metrics_output
        and "Ppc" not in metrics_output
    )


def test_validation_failure_is_printed_and_recorded(spark, tmp_path, data, capsys):
    main(["validate", *data, "--store", str(tmp_path / "log")], spark)
    assert "FAIL" in capsys.readouterr().out
    assert (tmp_path / "log" / "notifications").exists()


def test_study_saves_model(spark, tmp_path, exports):
    path = str(tmp_path / "model")
    main(["study", *exports, "--snapshot", "2024-06-01", "--save-model", path], spark)
    assert AdoptionModel.load(spark, path).snapshot == day("2024-06-01")


def test_stream_stops_after_processing_available_input(
    spark, tmp_path, exports, capsys
):
    path_args = [
        "--data",
        str(tmp_path / "landing"),
        "--store",
        str(tmp_path / "store"),
    ]
    main(["stream", "usage-files", *path_args], spark)
    assert "adopting_customers" in capsys.readouterr().out
