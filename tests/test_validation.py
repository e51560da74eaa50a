"""Test data quality checks, the overall validation status, and the logs that record both."""

from functools import partial

import pytest

from growth_metrics.definitions import MetricDefinitions
from growth_metrics.operators import validation
from growth_metrics.operators.validation import REPORT_SCHEMA, Tolerances
from growth_metrics.plans import run_log
from growth_metrics.plans.run_log import RunLog, ValidationLog
from growth_metrics.queries.validation import refresh_run_log
from growth_metrics.sources import scratch
from growth_metrics.sources.tables import local_table
from tests.support import assert_rows, customer, day, collect_single_row, write_tables


def collect_failed_checks(report_df) -> set[tuple[str, str]]:
    return {
        (row.check_name, row.metric)
        for row in report_df.collect()
        if row.status == "FAIL"
    }


@pytest.fixture
def hundred_customers(table):
    """Return tables with exactly 1% null channels, null usage counts and unmatched usage keys."""
    rows = [
        customer(n, channel="PPC" if n else None, subscribed="2025-01-02")
        for n in range(100)
    ]
    usage_rows = [(n + 1, 1, n or None) for n in range(100)]
    return table("customers_raw", rows), table("usage_raw", usage_rows)


def test_null_counts_as_one_unmatched_join_key(customers_raw, usage_raw):
    result_df = validation.check_join_integrity(customers_raw, usage_raw)
    assert_rows(result_df, [("join_integrity", 11, 9, 2, 2 / 11)])


def test_error_rates_within_tolerance_pass(hundred_customers):
    report_df = validation.validation_report(*hundred_customers)
    assert report_df.count() == 12
    assert collect_failed_checks(report_df) == set()


def test_error_rates_above_tolerance_fail(hundred_customers):
    strict_tolerances = Tolerances(null_share=0.009, unmatched_key_share=0.009)
    report_df = validation.validation_report(*hundred_customers, strict_tolerances)
    assert collect_failed_checks(report_df) == {
        ("null_checks_customers", "null_channel"),
        ("null_checks_usage", "null_total_usage"),
        ("join_integrity", "unmatched_usage_key_rate"),
        ("overall", "failed_checks"),
    }
    assert collect_single_row(report_df.filter("check_name = 'overall'"))["value"] == 3


def test_churn_rate_above_one_fails_range_check(table):
    rows = [
        customer(1, subscribed="2025-01-02", cancelled="2025-06-01"),
        customer(2, cancelled="2025-06-01"),
    ]
    report_df = validation.validation_report(
        table("customers_raw", rows), table("usage_raw", [(1, 1, 1)])
    )
    assert collect_failed_checks(report_df) == {
        ("range_sanity", "out_of_range_rates"),
        ("overall", "failed_checks"),
    }


def test_validation_log_stores_results_by_date_and_notifies_once_on_failure(
    spark, tmp_path
):
    def make_report(row_count: float, status: str):
        rows = [("row_counts", "usage_raw_rows", row_count, status)]
        return local_table(
            spark, [*rows, ("overall", "failed_checks", 0.0, status)], REPORT_SCHEMA
        )

    log = ValidationLog(spark, tmp_path)
    log.record(make_report(5.0, "PASS"), day("2026-04-01"))
    assert log.notifications.read().isEmpty()
    log.record(make_report(0.0, "FAIL"), day("2026-04-02"))
    log.record(make_report(0.0, "FAIL"), day("2026-04-02"))

    assert_rows(
        log.outcomes.read()
        .filter("check_name = 'overall'")
        .select("run_date", "status"),
        [(day("2026-04-01"), "PASS"), (day("2026-04-02"), "FAIL")],
    )
    notification = collect_single_row(log.notifications.read())
    assert notification["run_date"] == day("2026-04-02")
    assert "row_counts.usage_raw_rows" in notification["message"]


def test_run_log_tracks_definition_change_and_kpi_impact(
    spark, tmp_path, customers_raw, usage_raw
):
    log = RunLog(spark, tmp_path)
    log.record(customers_raw, usage_raw, day("2026-04-01"))
    log.record(
        customers_raw,
        usage_raw,
        day("2026-04-02"),
        MetricDefinitions(early_churn_days=45),
    )
    history_df = log.history()

    assert_rows(
        history_df.filter("value_change != 0").select(
            "run_date", "metric", "value_change"
        ),
        [(day("2026-04-02"), "early_churn_rate", 1 / 6)],
    )
    changed_df = history_df.filter("detail_changed")
    assert_rows(changed_df.select("metric"), [("early_churn_days",), ("kpi_churn",)])
    assert (
        collect_single_row(changed_df.filter("detail = '45'"))["previous_detail"]
        == "30"
    )
    statuses_df = history_df.filter("metric = 'overall.failed_checks'").select("detail")
    assert_rows(statuses_df, [("FAIL",), ("FAIL",)])


def test_run_history_persists_across_scratch_directories(spark, tmp_path, monkeypatch):
    empty_data_dir = write_tables(tmp_path, {})
    for run_date in ("2026-04-01", "2026-04-02"):
        monkeypatch.setattr(
            scratch, "_single_machine_folder", partial(str, tmp_path / run_date)
        )
        monkeypatch.setattr(run_log, "_today", partial(day, run_date))
        history_df = refresh_run_log(spark, empty_data_dir)
    section_counts_df = (
        history_df.groupBy("run_date", "section").count().drop("run_date")
    )
    assert_rows(
        section_counts_df, [("kpi", 9), ("validation", 12), ("definition", 15)] * 2
    )
