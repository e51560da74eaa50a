"""Test the warehouse refresh, its published views and the dashboard that reads them."""

import pytest
from pyspark.errors import AnalysisException

from growth_metrics.definitions import MetricDefinitions
from growth_metrics.operators import kpis
from growth_metrics.plans import publishing
from growth_metrics.plans.dashboard import Dashboard
from growth_metrics.plans.refresh import RefreshStopped, load_usage, refresh
from growth_metrics.plans.run_log import RunLog
from growth_metrics.sources.catalog import (
    create_namespace,
    quote_identifier,
    replace_table,
)
from tests.support import assert_rows, collect_single_row, write_csv
from tests.worked_example import CUSTOMERS, USAGE


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    return (
        write_csv(
            export_dir / "customers.csv",
            "Id,Signed up,Source,Paid since,Cancelled",
            CUSTOMERS,
        ),
        write_csv(
            export_dir / "usage.csv", "CUSTOMERID,action_type_id,total_usage", USAGE
        ),
    )


@pytest.fixture(scope="module")
def refreshed(spark, exports):
    return refresh(spark, *exports, "refreshed")


def test_published_views_are_queryable_from_another_session(
    spark, refreshed, customers, usage
):
    expected = {
        "dim_customers_clean": customers,
        "fct_usage_clean": usage,
        "kpi_signup_channel": kpis.kpi_signup_channel(customers),
        "kpi_conversion": kpis.kpi_conversion(customers),
        "kpi_churn": kpis.kpi_churn(customers),
        "kpi_engagement_summary": kpis.kpi_engagement_summary(customers, usage),
        "kpi_feature_adoption": kpis.kpi_feature_adoption(customers, usage),
        "kpi_power_users": kpis.kpi_power_users(customers, usage),
        "kpi_north_star_subscriber_detail": kpis.north_star_subscriber_detail(
            customers, usage
        ),
    }
    assert refreshed.views == list(expected)
    other_session = spark.newSession()
    for name, expected_df in expected.items():
        view_df = other_session.sql(f"SELECT * FROM refreshed.{name}")
        assert view_df.dtypes == expected_df.dtypes
        assert_rows(view_df, expected_df)


def test_failed_check_is_reported_without_raising(refreshed):
    checks = {
        (check, metric): value for check, metric, value in refreshed.checks.collect()
    }
    assert len(checks) == 16
    assert checks["null_checks_usage", "null_customerid"] == 1


def test_dashboard_filters_all_outputs_except_channel_options(spark, refreshed):
    dashboard = Dashboard.read(spark, "refreshed", ["Ppc"])
    options = [("Ppc",), ("Sales",), ("Seo",), ("Unknown",)]
    assert_rows(dashboard.channel_options, options, ordered=True)
    assert_rows(dashboard.preview, [(1, "Ppc", True), (2, "Ppc", False)])
    metrics = (2, 0.5, 1.0, 0.5, 0.5, 0.0, 1.0)
    assert_rows(dashboard.figures, [("Ppc", *metrics), (None, *metrics)])
    with pytest.raises(ValueError, match="one or more channels"):
        Dashboard.read(spark, "refreshed", [])


def test_missing_export_aborts_refresh_before_modifying_tables(
    spark, refreshed, tmp_path
):
    customers_path = write_csv(tmp_path / "customers.csv", "header", CUSTOMERS[:1])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh(spark, customers_path, str(tmp_path / "absent.csv"), "refreshed")
    assert_rows(spark.table("refreshed.customers_raw"), CUSTOMERS)


def test_rerun_recovers_interrupted_refresh_and_views_reflect_later_updates(
    spark, exports, tmp_path, monkeypatch, refreshed
):
    original_replace_view = publishing.replace_view

    def fail_on_churn_view(session, namespace, name, query):
        if name == "kpi_churn":
            raise ConnectionError("stopped")
        original_replace_view(session, namespace, name, query)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(publishing, "replace_view", fail_on_churn_view)
        refresh(spark, *exports, "repaired")
    assert_rows(refresh(spark, *exports, "repaired").checks, refreshed.checks)
    assert_rows(spark.table("repaired.usage_raw"), USAGE)

    load_usage(
        spark, write_csv(tmp_path / "usage.csv", "header", [(5, 2, 1)]), "repaired"
    )
    assert_rows(spark.table("repaired.kpi_feature_adoption"), [(2, 1, 8, 0.125)])

    publishing.publish_views(spark, "repaired", MetricDefinitions(early_churn_days=45))
    assert (
        collect_single_row(spark.table("repaired.kpi_churn"))["early_churn_customers"]
        == 2
    )


def test_rejected_files_are_recorded_in_audit_table(spark, tmp_path):
    write_csv(tmp_path / "sound.csv", "header", [(1, 2, 3)])
    write_csv(tmp_path / "short.csv", "header", [(1, 2)])
    assert_rows(load_usage(spark, str(tmp_path), "reported").rows, [(1, 2, 3)])
    rejected_file = collect_single_row(
        spark.table("reported.usage_raw_files").filter("refusal IS NOT NULL")
    )
    assert rejected_file["file_name"].endswith("/short.csv")


@pytest.mark.parametrize(
    ("rows", "reason"), [([(1, 2)], "1 refused"), (None, "no files")]
)
def test_aborted_all_or_nothing_refresh_preserves_tables(
    spark, refreshed, tmp_path, rows, reason
):
    customers_path = write_csv(tmp_path / "customers.csv", "header", CUSTOMERS[:1])
    (tmp_path / "usage").mkdir()
    if rows:
        write_csv(tmp_path / "usage" / "short.csv", "header", rows)
    with pytest.raises(RefreshStopped, match=f"usage has {reason}"):
        refresh(
            spark,
            customers_path,
            str(tmp_path / "usage"),
            "refreshed",
            all_or_nothing=True,
        )
    assert_rows(spark.table("refreshed.customers_raw"), CUSTOMERS)
    assert_rows(spark.table("refreshed.usage_raw"), USAGE)


def test_rejected_file_fails_validation_even_when_loaded_rows_are_valid(
    spark, tmp_path
):
    customers_path = write_csv(tmp_path / "customers.csv", "header", CUSTOMERS[:1])
    write_csv(tmp_path / "usage" / "sound.csv", "header", [(1, 1, 1)])
    write_csv(tmp_path / "usage" / "short.csv", "header", [(1, 1, 1), (1, 2)])
    result = refresh(spark, customers_path, str(tmp_path / "usage"), "lossy")
    log = RunLog(spark, tmp_path / "log")
    log.record(result.customers.rows, result.usage.rows, load=result)

    failed_df = (
        log.validation.outcomes.read()
        .filter("status = 'FAIL'")
        .select("metric", "value")
    )
    expected = [
        ("usage_refused_files", 1.0),
        ("usage_missing_rows", 2.0),
        ("failed_checks", 2.0),
    ]
    assert_rows(failed_df, expected)
    assert (
        "usage_refused_files"
        in collect_single_row(log.validation.notifications.read())["message"]
    )
    assert collect_single_row(log.validation.refused_files.read())[
        "file_name"
    ].endswith("/short.csv")


def test_report_pages_are_queryable_and_reflect_later_loads(
    spark, exports, table, tmp_path
):
    refresh(spark, *exports, "paged")
    replace_table(table("action_labels", [(2, "Edit")]), "paged", "action_labels")
    assert len(publishing.publish_pages(spark, "paged")) == 4
    load_usage(spark, write_csv(tmp_path / "usage.csv", "header", [(5, 2, 1)]), "paged")
    page_df = spark.newSession().sql("SELECT * FROM paged.feature_adoption_by_channel")
    assert_rows(page_df, [("Unknown", 2, "Edit", 1, 2, 0.5)])


def test_failed_write_preserves_existing_table(spark, usage_raw, tmp_path):
    create_namespace(spark, "kept", str(tmp_path / "it's a place"))
    replace_table(usage_raw, "kept", "usage_raw")
    failing_df = spark.range(3).selectExpr("int(raise_error('disk full')) AS n")
    with pytest.raises(Exception, match="disk full"):
        replace_table(failing_df, "kept", "usage_raw")
    assert_rows(spark.table("kept.usage_raw"), USAGE)
    assert list((tmp_path / "it's a place").rglob("*.parquet"))


def test_replace_table_allows_schema_change(spark, usage_raw):
    replace_table(usage_raw, "reshaped", "numbers")
    assert_rows(replace_table(spark.range(2), "reshaped", "numbers"), [(0,), (1,)])


def test_replace_table_does_not_drop_managed_table(spark, usage_raw):
    create_namespace(spark, "guarded")
    spark.range(2).write.saveAsTable("guarded.usage_raw")
    with pytest.raises(ValueError, match="isn't an external table"):
        replace_table(usage_raw, "guarded", "usage_raw")
    assert spark.table("guarded.usage_raw").count() == 2


def test_quote_identifier_prevents_sql_injection():
    assert (
        quote_identifier("catalog.growth", "kpi_churn")
        == "`catalog`.`growth`.`kpi_churn`"
    )
    with pytest.raises(ValueError, match="catalog name"):
        quote_identifier("growth`; DROP TABLE x")
