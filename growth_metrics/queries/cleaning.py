"""Queries for the cleaned tables that every KPI depends on."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import cleaning
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import CHANNEL_LABEL_SQL, CUSTOMERS_CTE
from growth_metrics.sources.tables import read_table

_FLAGS = """signup_date IS NULL AS dq_missing_signup_date,
       coalesce(signup_date - first_subscription_date, 0) > 0 AS dq_subscription_before_signup,
       coalesce(first_subscription_date - cancel_date, 0) > 0 AS dq_cancel_before_subscription"""


def dim_customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer row with its normalized channel and three data quality flags."""
    return inputs.customers(spark, data_dir)


DIM_CUSTOMERS_CLEAN_SQL = f"WITH {CUSTOMERS_CTE} SELECT *, {_FLAGS} FROM labelled"


def customer_dq_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw customer row unchanged, with data quality flags added."""
    return cleaning.customer_dq_flags(read_table(spark, data_dir, "customers_raw"))


CUSTOMER_DQ_FLAGS_SQL = f"SELECT *, {_FLAGS} FROM customers_raw"


def fct_usage_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usage row, flagging null or negative counts and clamping negatives to 0."""
    return inputs.usage(spark, data_dir)


FCT_USAGE_CLEAN_SQL = """
SELECT customerid, action_type_id, uses * (uses > 0)::INT AS total_usage,
       uses IS NULL AS dq_missing_total_usage, uses < 0 AS dq_negative_total_usage
FROM (SELECT * RENAME (total_usage AS uses) FROM usage_raw)"""


def valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customers whose dates are in chronological order, as used by most KPIs."""
    valid = cleaning.valid_customers(inputs.customers(spark, data_dir))
    return valid.drop(*cleaning.CUSTOMER_FLAGS)


VALID_CUSTOMERS_SQL = f"WITH {CUSTOMERS_CTE} FROM valid"


def channel_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw channel value to its normalized label, with row and customer counts."""
    return cleaning.channel_label_map(read_table(spark, data_dir, "customers_raw"))


CHANNEL_LABEL_MAP_SQL = f"""
SELECT raw_channel, label AS channel, count(*) AS row_count,
       count(DISTINCT customerid) AS customers, count(*) OVER (PARTITION BY label) AS spellings
FROM (SELECT customerid, channel AS raw_channel, {CHANNEL_LABEL_SQL} AS label FROM customers_raw)
GROUP BY raw_channel, label"""
