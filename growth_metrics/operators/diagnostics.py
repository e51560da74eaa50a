"""Diagnostics for a failed validation: rows with data quality issues and their impact on the KPIs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.functions.measures import total
from growth_metrics.operators.cleaning import CUSTOMER_FLAGS, USAGE_FLAGS
from growth_metrics.operators.joins import customer_ids, known_ids
from growth_metrics.operators.kpis import customer_milestones
from growth_metrics.operators.reshaping import aggregate_to_rows, union_by_name

# The expected grain of each raw table.
DOCUMENTED_KEYS = {
    "customers_raw": ("customerid",),
    "usage_raw": ("customerid", "action_type_id"),
}

CUSTOMER_ISSUES = {
    "null_customerid": "isnull(customerid)",
    "null_channel": "isnull(channel)",
    **CUSTOMER_FLAGS,
}
USAGE_ISSUES = {
    "null_customerid": "isnull(customerid)",
    "null_action_type_id": "isnull(action_type_id)",
    **USAGE_FLAGS,
}


def data_quality_profile(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Count the rows affected by each issue in each raw table. One row may have several issues."""

    def count_issues(issues: Mapping[str, str]) -> dict[str, Column]:
        return {issue: F.expr(f"count_if({rule})") for issue, rule in issues.items()}

    usage_by_customer = usage_raw.groupBy("customerid").agg(
        F.count("*").alias("rows"),
        *(n.alias(issue) for issue, n in count_issues(USAGE_ISSUES).items()),
    )
    usage_keys = usage_by_customer.join(known_ids(customers_raw), "customerid", "left")
    usage_issue_counts = {
        **{issue: total(issue) for issue in USAGE_ISSUES},
        "unknown_customer": total(
            "rows", F.isnotnull("customerid") & F.isnull("known")
        ),
    }
    profiles = [
        _profile_table(
            "customers_raw", customers_raw, count_issues(CUSTOMER_ISSUES), F.count("*")
        ),
        _profile_table("usage_raw", usage_keys, usage_issue_counts, total("rows")),
    ]
    return union_by_name(profiles).withColumn(
        "flagged_share", F.try_divide("flagged_rows", "total_rows")
    )


def unmatched_usage_keys(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Return orphaned customer ids in usage, including null, with the usage the KPIs exclude."""
    return (
        usage_raw.groupBy("customerid", "action_type_id")
        .agg(
            F.count("*").alias("rows"),
            total("total_usage", F.col("total_usage") > 0).alias("uses"),
        )
        .join(customer_ids(customers_raw), "customerid", "left_anti")
        .groupBy("customerid")
        .agg(
            F.sum("rows").alias("usage_rows"),
            F.count("action_type_id").alias("actions"),
            F.sum("uses").alias("lost_usage"),
        )
    )


def check_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarise ``key`` uniqueness in one row, distinguishing exact duplicates from conflicts."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
        .agg(
            total("rows").alias("total_rows"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).alias("duplicated_keys"),
            F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
            F.zeroifnull(F.max("rows")).alias("max_rows_per_key"),
        )
    )


def check_documented_keys(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Run :func:`check_duplicate_keys` on both raw tables, each at its documented grain."""
    tables = {"customers_raw": customers_raw, "usage_raw": usage_raw}
    return union_by_name(
        check_duplicate_keys(tables[name], key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in DOCUMENTED_KEYS.items()
    )


def check_join_inflation(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Measure join fan-out and excess usage for cleaned customers with multiple valid rows."""
    duplicated_customers = customer_milestones(customers).filter("valid_rows > 1")
    usage_by_customer = usage.groupBy("customerid").agg(
        F.count("*").alias("usage_rows"), total("total_usage").alias("usage_sum")
    )
    return duplicated_customers.join(usage_by_customer, "customerid").selectExpr(
        "customerid",
        "valid_rows AS customer_rows",
        "usage_rows",
        "valid_rows * usage_rows AS joined_rows",
        "usage_sum",
        "usage_sum * (valid_rows - 1) AS excess_usage",
    )


def _profile_table(
    name: str, df: DataFrame, issue_counts: Mapping[str, Column], total_rows: Column
) -> DataFrame:
    issue_structs = (
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(issue).alias("issue"),
            count.alias("flagged_rows"),
            total_rows.alias("total_rows"),
        )
        for issue, count in issue_counts.items()
    )
    return aggregate_to_rows(df, issue_structs)
