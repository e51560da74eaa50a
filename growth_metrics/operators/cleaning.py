"""The cleaning layer, and the customer populations that the metrics are defined on.

Cleaning never drops or merges rows. It standardises values and adds data quality flags, and each
metric then chooses which flags exclude a row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.functions.channels import channel_label_sql, normalize_channel
from growth_metrics.operators.joins import look_up

# The rules are SQL expressions, so that the published views and the DataFrames share them.
CUSTOMER_FLAGS = {
    "dq_missing_signup_date": "isnull(signup_date)",
    "dq_subscription_before_signup": "(first_subscription_date < signup_date) IS TRUE",
    "dq_cancel_before_subscription": "(cancel_date < first_subscription_date) IS TRUE",
}
USAGE_FLAGS = {
    "dq_missing_total_usage": "isnull(total_usage)",
    "dq_negative_total_usage": "total_usage < 0",
}
DATE_ORDER_FLAGS = ("dq_subscription_before_signup", "dq_cancel_before_subscription")

CLEAN_CUSTOMER_COLUMNS = (
    "customerid",
    "signup_date",
    f"{channel_label_sql('channel')} AS channel",
    "first_subscription_date",
    "cancel_date",
    *(f"{rule} AS {flag}" for flag, rule in CUSTOMER_FLAGS.items()),
)
CLEAN_USAGE_COLUMNS = (
    "customerid",
    "action_type_id",
    "if(total_usage < 0, 0, total_usage) AS total_usage",
    *(f"{rule} AS {flag}" for flag, rule in USAGE_FLAGS.items()),
)


def no_dq_flags_sql(flags: Sequence[str] = DATE_ORDER_FLAGS) -> str:
    """Build a SQL predicate matching cleaned rows with none of ``flags`` set."""
    return " AND ".join(f"NOT {flag}" for flag in flags) or "true"


def customer_dq_flags(customers_raw: DataFrame) -> DataFrame:
    """Add the three data quality flags to raw customers. Comparisons with a null date are false."""
    return customers_raw.withColumns(
        {flag: F.expr(rule) for flag, rule in CUSTOMER_FLAGS.items()}
    )


def clean_customers(customers_raw: DataFrame) -> DataFrame:
    """Build the customer dimension: every raw row with its reporting channel and quality flags."""
    return customers_raw.selectExpr(*CLEAN_CUSTOMER_COLUMNS)


def clean_usage(usage_raw: DataFrame) -> DataFrame:
    """Build the usage fact table, clamping negative counts to 0. Flags describe the raw value."""
    return usage_raw.selectExpr(*CLEAN_USAGE_COLUMNS)


def valid_customers(
    customers: DataFrame, flags: Sequence[str] = DATE_ORDER_FLAGS
) -> DataFrame:
    """Filter out cleaned rows with any of ``flags`` set; by default, those with misordered dates."""
    return customers.filter(no_dq_flags_sql(flags))


def subscriber_rows(customers: DataFrame) -> DataFrame:
    """Return the valid cleaned rows that have a subscription, including duplicates and null ids."""
    return valid_customers(customers).filter("first_subscription_date IS NOT NULL")


def first_signups(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each valid customer's earliest non-null ``signup_date`` within each ``by`` group."""
    return (
        valid_customers(customers)
        .filter("customerid IS NOT NULL AND signup_date IS NOT NULL")
        .groupBy("customerid", *by)
        .agg(F.min("signup_date").alias("signup_date"))
    )


def subscriptions(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate subscriber rows to one subscription per customer within each ``by`` group.

    ``start_date`` is the earliest subscription date; ``end_date`` is the latest cancellation, if any.
    """
    return (
        subscriber_rows(customers)
        .filter("customerid IS NOT NULL")
        .groupBy("customerid", *by)
        .agg(
            F.min("first_subscription_date").alias("start_date"),
            F.max("cancel_date").alias("end_date"),
        )
    )


def channel_label_map(customers_raw: DataFrame) -> DataFrame:
    """Map raw channels to reporting labels, with row, customer and per-label spelling counts."""
    raw_channels = (
        customers_raw.groupBy(F.col("channel").alias("raw_channel"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customerid").alias("customers"),
        )
        .select(
            "raw_channel",
            normalize_channel("raw_channel").alias("channel"),
            "row_count",
            "customers",
        )
    )
    spelling_counts = raw_channels.groupBy("channel").agg(
        F.count("*").alias("spellings")
    )
    return look_up(raw_channels, spelling_counts, "channel")
