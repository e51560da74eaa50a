"""Data quality queries: refresh checks, validation reports and diagnostics for failed checks."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import diagnostics, validation
from growth_metrics.plans.refresh import refresh
from growth_metrics.plans.run_log import RunLog, ValidationLog
from growth_metrics.queries import inputs, kpis
from growth_metrics.queries.shared_sql import (
    CUSTOMER_FILES_CTE,
    CUSTOMERS_CTE,
    USAGE_FILES_CTE,
    build_checks_cte,
    substitute_raw_tables,
)
from growth_metrics.sources.scratch import discarding_scratch
from growth_metrics.sources.tables import local_table, read_table

_CHECKS = build_checks_cte("customers_raw", "usage_raw")


def _single_check_sql(check_type: str, counts: str = "", rates: str = "") -> str:
    """Build SQL that pivots one check's named count and rate metrics into a single row."""
    metric_types = dict.fromkeys(counts.split(), "BIGINT") | dict.fromkeys(
        rates.split(), "DOUBLE"
    )
    select_exprs = (
        f"max(value) FILTER (metric = '{m}')::{dtype} AS {m}"
        for m, dtype in metric_types.items()
    )
    return f"""
WITH {_CHECKS}
SELECT check_type, {", ".join(select_exprs)}
FROM checks WHERE check_type = '{check_type}' GROUP BY check_type"""


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return validation.check_row_counts(*inputs.raw_tables(spark, data_dir))


CHECK_ROW_COUNTS_SQL = _single_check_sql(
    "row_counts", "customers_raw_rows usage_raw_rows"
)


def check_customer_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null IDs, signup dates and channels in ``customers_raw``."""
    return validation.check_customer_nulls(read_table(spark, data_dir, "customers_raw"))


CHECK_CUSTOMER_NULLS_SQL = _single_check_sql(
    "null_checks_customers", "total_rows null_customerid null_signup_date null_channel"
)


def check_usage_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of ``usage_raw``."""
    return validation.check_usage_nulls(read_table(spark, data_dir, "usage_raw"))


CHECK_USAGE_NULLS_SQL = _single_check_sql(
    "null_checks_usage",
    "total_rows null_customerid null_action_type_id null_total_usage",
)


def check_join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer IDs in ``usage_raw`` with and without a matching customer."""
    return validation.check_join_integrity(*inputs.raw_tables(spark, data_dir))


CHECK_JOIN_INTEGRITY_SQL = _single_check_sql(
    "join_integrity",
    counts="distinct_usage_keys matched_usage_keys unmatched_usage_keys",
    rates="unmatched_usage_key_rate",
)


def check_share_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the signup shares of the raw channel labels sum to 1."""
    return validation.check_share_reconciliation(
        read_table(spark, data_dir, "customers_raw")
    )


CHECK_SHARE_RECONCILIATION_SQL = _single_check_sql(
    "reconciliation_channel_share", rates="signup_share_sum abs_delta_from_1"
)


@discarding_scratch()
def check_rate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every KPI rate is between 0 and 1."""
    summary = validation.Summary.of(*inputs.raw_tables(spark, data_dir)).stored()
    ranges = validation.check_rate_ranges(summary.rate_views())
    return local_table(spark, ranges.collect(), ranges.schema)


CHECK_RATE_RANGES_SQL = " UNION ALL ".join(
    f"""
SELECT '{view}' AS view_name, '{rate}' AS metric, count(*) AS row_count,
       min({rate}) AS min_rate, max({rate}) AS max_rate,
       count(*) FILTER ({rate} NOT BETWEEN 0 AND 1) AS out_of_range_rates,
       if(out_of_range_rates = 0, 'PASS', 'FAIL') AS status
FROM ({query})"""
    for view, rate, query in [
        ("kpi_signup_channel", "signup_share", kpis.KPI_SIGNUP_CHANNEL_SQL),
        ("kpi_conversion", "trial_to_paid_conversion_rate", kpis.KPI_CONVERSION_SQL),
        ("kpi_churn", "churn_rate", kpis.KPI_CHURN_SQL),
        ("kpi_churn", "early_churn_rate", kpis.KPI_CHURN_SQL),
        (
            "kpi_engagement_summary",
            "active_usage_penetration",
            kpis.KPI_ENGAGEMENT_SUMMARY_SQL,
        ),
        (
            "kpi_feature_adoption",
            "feature_adoption_rate",
            kpis.KPI_FEATURE_ADOPTION_SQL,
        ),
        (
            "kpi_power_users",
            "power_user_rate",
            f"FROM ({kpis.POWER_USER_SENSITIVITY_SQL}) WHERE percentile = 75",
        ),
    ]
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables, log the PASS/FAIL result by UTC date and alert on failure."""
    report = validation.validation_report(*inputs.raw_tables(spark, data_dir))
    return ValidationLog(
        spark, inputs.persistent_store_path(spark, data_dir, "validation")
    ).record(report)


VALIDATION_REPORT_SQL = f"""
WITH {_CHECKS},
measures AS (
    SELECT *, max(value) FILTER (metric = 'total_rows') OVER (PARTITION BY check_type) AS size
    FROM checks
    UNION ALL SELECT 'range_sanity', 'out_of_range_rates', sum(out_of_range_rates), NULL
    FROM ({CHECK_RATE_RANGES_SQL})),
judged AS (
    SELECT check_type AS check_name, metric, value, if(CASE
        WHEN check_type = 'row_counts' THEN value > 0
        WHEN metric IN ('null_customerid', 'out_of_range_rates') THEN value = 0
        WHEN metric = 'unmatched_usage_key_rate' THEN value <= 0.01
        WHEN metric = 'abs_delta_from_1' THEN value < 0.001
        ELSE 100 * value <= size END, 'PASS', 'FAIL') AS status
    FROM measures
    WHERE metric NOT IN ('total_rows', 'signup_share_sum') AND metric NOT LIKE '%keys')
FROM judged
UNION ALL SELECT 'overall', 'failed_checks', count(*), if(count(*) = 0, 'PASS', 'FAIL')
FROM judged WHERE status = 'FAIL'"""


def refresh_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both CSV exports and log a validation report that also fails on lost files or rows."""
    namespace = inputs.namespace(spark, data_dir, "judged")
    load_result = refresh(
        spark, *inputs.restore_csv_folders(spark, data_dir), namespace
    )
    tables = load_result.customers.rows, load_result.usage.rows
    report = validation.validation_report(
        *tables, source_losses=load_result.source_losses()
    )
    log = ValidationLog(
        spark, inputs.persistent_store_path(spark, data_dir, "verdicts")
    )
    return log.record(report, refused=load_result.refused)


REFRESH_VERDICT_SQL = f"""
WITH {CUSTOMER_FILES_CTE}, {USAGE_FILES_CTE},
losses(metric, value) AS (
    SELECT 'customers_refused_files', count(DISTINCT file_name) FROM customer_lines WHERE malformed
    UNION ALL
    SELECT 'usage_refused_files', count(DISTINCT file_name) FROM usage_lines WHERE malformed
    UNION ALL SELECT 'customers_missing_rows', count(*) - (SELECT count(*) FROM loaded_customers)
    FROM customer_lines WHERE is_data
    UNION ALL SELECT 'usage_missing_rows', count(*) - (SELECT count(*) FROM loaded_usage)
    FROM usage_lines WHERE is_data),
verdicts AS (
    FROM ({substitute_raw_tables(VALIDATION_REPORT_SQL, "loaded_customers", "loaded_usage")})
    WHERE check_name <> 'overall'
    UNION ALL SELECT 'source_files', metric, value, if(value = 0, 'PASS', 'FAIL') FROM losses)
FROM verdicts
UNION ALL SELECT 'overall', 'failed_checks', count(*), if(count(*) = 0, 'PASS', 'FAIL')
FROM verdicts WHERE status = 'FAIL'"""


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log today's KPI values, validation result and definitions, and return the full history."""
    log = RunLog(spark, inputs.persistent_store_path(spark, data_dir, "run_log"))
    log.record(*inputs.raw_tables(spark, data_dir))
    return log.history()


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by each null check and data quality rule, per raw table."""
    return diagnostics.data_quality_profile(*inputs.raw_tables(spark, data_dir))


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{issue}' AS issue, count(*) FILTER (hit) AS flagged_rows,
       count(*) AS total_rows, flagged_rows / nullif(total_rows, 0) AS flagged_share
FROM (SELECT {rule} AS hit FROM {table} t)"""
    for table, issue, rule in [
        ("customers_raw", "null_customerid", "customerid IS NULL"),
        ("customers_raw", "null_channel", "channel IS NULL"),
        ("customers_raw", "dq_missing_signup_date", "signup_date IS NULL"),
        (
            "customers_raw",
            "dq_subscription_before_signup",
            "first_subscription_date < signup_date",
        ),
        (
            "customers_raw",
            "dq_cancel_before_subscription",
            "cancel_date < first_subscription_date",
        ),
        ("usage_raw", "null_customerid", "customerid IS NULL"),
        ("usage_raw", "null_action_type_id", "action_type_id IS NULL"),
        ("usage_raw", "dq_missing_total_usage", "total_usage IS NULL"),
        ("usage_raw", "dq_negative_total_usage", "total_usage < 0"),
        (
            "usage_raw",
            "unknown_customer",
            "customerid NOTNULL AND (customerid IN (SELECT customerid FROM customers_raw))"
            " IS NOT TRUE",
        ),
    ]
)


def unmatched_usage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage keys with no matching customer, and their usage that the KPIs exclude."""
    return diagnostics.unmatched_usage_keys(*inputs.raw_tables(spark, data_dir))


UNMATCHED_USAGE_KEYS_SQL = """
SELECT customerid, count(*) AS usage_rows, count(DISTINCT action_type_id) AS actions,
       sum(greatest(total_usage, 0))::BIGINT AS lost_usage
FROM usage_raw ANTI JOIN customers_raw USING (customerid) GROUP BY customerid"""


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table's documented grain, distinguishing exact duplicates from conflicts."""
    return diagnostics.check_documented_keys(*inputs.raw_tables(spark, data_dir))


CHECK_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       count(*) AS distinct_keys, count(*) FILTER (n > 1) AS duplicated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys, coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT count(*) AS n, count(DISTINCT t) AS versions FROM {table} t GROUP BY {key})"""
    for table, key in [
        ("customers_raw", "customerid"),
        ("usage_raw", "customerid, action_type_id"),
    ]
)


def check_join_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose duplicate rows cause join fan-out, with their excess KPI usage."""
    return diagnostics.check_join_inflation(*inputs.clean_tables(spark, data_dir))


CHECK_JOIN_INFLATION_SQL = f"""
WITH {CUSTOMERS_CTE},
joined AS (
    SELECT customerid, count(*) AS joined_rows, sum(greatest(total_usage, 0)) AS joined_sum
    FROM valid JOIN usage_raw USING (customerid) GROUP BY ALL),
alone AS (
    SELECT customerid, count(*) AS usage_rows, sum(greatest(total_usage, 0))::BIGINT AS usage_sum
    FROM usage_raw GROUP BY ALL)
SELECT customerid, joined_rows // usage_rows AS customer_rows, usage_rows, joined_rows, usage_sum,
       (joined_sum - usage_sum)::BIGINT AS excess_usage
FROM joined JOIN alone USING (customerid) WHERE joined_rows > usage_rows"""
