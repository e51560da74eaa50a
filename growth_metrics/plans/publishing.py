"""Publish the cleaning views, KPI views and report pages to the catalog for SQL users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.definitions import DEFAULT_DEFINITIONS, MetricDefinitions
from growth_metrics.operators import view_sql
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.sources.catalog import (
    create_namespace,
    register_external_table,
    quote_identifier,
    replace_view,
)
from growth_metrics.sources.tables import read_table, table_path

RAW_TABLES = ("customers_raw", "usage_raw")
CUSTOMER_VIEW = "dim_customers_clean"
USAGE_VIEW = "fct_usage_clean"
SUBSCRIBER_VIEW = "kpi_north_star_subscriber_detail"


def view_queries(
    namespace: str, definitions: MetricDefinitions = DEFAULT_DEFINITIONS
) -> dict[str, str]:
    """Return each view's SQL by name, in dependency order: cleaning views, then KPI views."""
    customers_raw, usage_raw = (
        quote_identifier(namespace, table) for table in RAW_TABLES
    )
    customers = quote_identifier(namespace, CUSTOMER_VIEW)
    usage = quote_identifier(namespace, USAGE_VIEW)
    percentile = definitions.power_user_percentile
    return {
        CUSTOMER_VIEW: view_sql.clean_customers(customers_raw),
        USAGE_VIEW: view_sql.clean_usage(usage_raw),
        "kpi_signup_channel": view_sql.signup_channel(customers),
        "kpi_conversion": view_sql.conversion(customers),
        "kpi_churn": view_sql.churn(customers, definitions.early_churn_days),
        "kpi_engagement_summary": view_sql.engagement_summary(customers, usage),
        "kpi_feature_adoption": view_sql.feature_adoption(customers, usage),
        "kpi_power_users": view_sql.power_users(customers, usage, percentile),
        SUBSCRIBER_VIEW: view_sql.subscriber_detail(
            customers, usage, definitions.core_actions
        ),
    }


def page_queries(
    namespace: str, definitions: MetricDefinitions = DEFAULT_DEFINITIONS
) -> dict[str, str]:
    """Return each report page's SQL by name. Pages depend on the cleaning views and action labels."""
    customers = quote_identifier(namespace, CUSTOMER_VIEW)
    usage = quote_identifier(namespace, USAGE_VIEW)
    labels = quote_identifier(namespace, "action_labels")
    early_churn_days = definitions.early_churn_days
    return {
        "executive_kpi_summary": view_sql.executive_summary(
            customers, usage, definitions.core_actions, early_churn_days
        ),
        "conversion_by_channel": view_sql.conversion_by_channel(customers),
        "churn_by_channel": view_sql.churn(customers, early_churn_days, by=["channel"]),
        "feature_adoption_by_channel": view_sql.feature_adoption_by_channel(
            customers, usage, labels
        ),
    }


def attach_raw_tables(
    spark: SparkSession,
    namespace: str,
    data_dir: str,
    names: Sequence[str] = RAW_TABLES,
) -> None:
    """Register the raw tables in ``data_dir`` as external tables, without copying the data."""
    create_namespace(spark, namespace)
    for name in names:
        schema = read_table(spark, data_dir, name).schema
        register_external_table(
            spark, namespace, name, table_path(data_dir, name), schema
        )


def publish_views(
    spark: SparkSession,
    namespace: str,
    definitions: MetricDefinitions = DEFAULT_DEFINITIONS,
) -> list[str]:
    """Create or replace the nine views over the namespace's raw tables, and return their names."""
    queries = view_queries(namespace, definitions)
    for name, query in queries.items():
        replace_view(spark, namespace, name, query)
    return list(queries)


def publish_pages(
    spark: SparkSession,
    namespace: str,
    definitions: MetricDefinitions = DEFAULT_DEFINITIONS,
) -> list[str]:
    """Create or replace the four report pages and their upstream views, and return the page names.

    The namespace must contain the raw tables and ``action_labels``.
    """
    create_namespace(spark, namespace)
    publish_views(spark, namespace, definitions)
    queries = page_queries(namespace, definitions)
    for name, query in queries.items():
        replace_view(spark, namespace, name, query)
    return list(queries)


def read_view_metrics(
    spark: SparkSession,
    namespace: str,
    views: Sequence[str],
    labels: Sequence[str],
    without: Sequence[str] = (),
) -> DataFrame:
    """Read views and unpivot them to long format: ``view_name``, labels, ``metric``, ``value``.

    Every column not in ``labels`` is a metric. Label columns missing from a view are null.
    The columns in ``without`` are excluded.
    """

    def unpivot_view(name: str) -> DataFrame:
        view = spark.table(quote_identifier(namespace, name)).withColumn(
            "view_name", F.lit(name)
        )
        id_cols = [label for label in ["view_name", *labels] if label in view.columns]
        return view.drop(*without).unpivot(id_cols, None, "metric", "value")

    return union_by_name(map(unpivot_view, views)).select(
        "view_name", *labels, "metric", "value"
    )


def row_counts_from_metrics(metrics: DataFrame, views: Sequence[str]) -> DataFrame:
    """Count each view's rows from :func:`read_view_metrics`, which emits each metric once per row."""
    view_name_col = F.explode(F.lit(list(views))).alias("view_name")
    all_views = metrics.sparkSession.range(0, 1, numPartitions=1).select(view_name_col)
    return (
        union_by_name([all_views, metrics.filter(F.col("view_name").isin(*views))])
        .groupBy("view_name", "metric")
        .agg(F.count("metric").alias("row_count"))
        .groupBy("view_name")
        .agg(F.max("row_count").alias("row_count"))
    )


def view_row_counts(spark: SparkSession, namespace: str, views: list[str]) -> DataFrame:
    """Read each view from the catalog and count its rows."""
    return union_by_name(
        spark.table(quote_identifier(namespace, name)).agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        for name in views
    )
