"""KPI reports by period, channel and product, from cleaned customers and usage.

Customer counts are distinct non-null ids, and an id seen in several groups counts in each.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.definitions import (
    CORE_ACTIONS,
    DEFAULT_DEFINITIONS,
    MetricDefinitions,
)
from growth_metrics.functions.dates import calendar_periods
from growth_metrics.functions.measures import nested_literal, count_customers_where
from growth_metrics.operators import view_sql
from growth_metrics.operators.cleaning import subscriptions, valid_customers
from growth_metrics.operators.joins import look_up
from growth_metrics.operators.kpis import customer_milestones
from growth_metrics.operators.reshaping import (
    aggregate_to_rows,
    union_by_name,
    with_null_row,
)
from growth_metrics.operators.view_sql import evaluate

# Windows, in days, compared in the sensitivity analysis of the early-churn definition.
SENSITIVITY_WINDOWS = (15, 30, 45)


def new_signups(
    customers: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row counting customers who signed up in ``[start, end)``; bounds are optional."""
    if start is not None:
        customers = customers.filter(F.col("signup_date") >= start)
    if end is not None:
        customers = customers.filter(F.col("signup_date") < end)
    return customers.agg(F.count_distinct("customerid").alias("new_signups"))


def new_signups_by_period(
    customers: DataFrame, grains: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Compute :func:`new_signups` per non-empty calendar period, with no data quality filter."""
    return (
        customers.filter("customerid IS NOT NULL AND signup_date IS NOT NULL")
        .select("customerid", F.inline(calendar_periods("signup_date", grains)))
        .groupBy("grain", "period_start", "period_end")
        .agg(F.count_distinct("customerid").alias("new_signups"))
    )


def period_kpis(
    customers: DataFrame,
    periods: Sequence[tuple[date, date]],
    early_days: int = DEFAULT_DEFINITIONS.early_churn_days,
) -> DataFrame:
    """Compute conversion, churn and net growth per period ``[start, end)``. Periods may overlap.

    Conversion covers the period's signups and early churn covers its new subscriptions, even if the
    outcome occurs after the period ends. Period churn is the share of opening subscriptions that
    end during the period.
    """
    if not periods or any(start > end for start, end in periods):
        raise ValueError(
            "Give one or more periods, none of which ends before it starts"
        )
    period_array = nested_literal(
        [
            {"period_start": str(start), "period_end": str(end)}
            for start, end in sorted({*periods})
        ],
        "array<struct<period_start:date,period_end:date>>",
    )
    period_cols = ["period_start", "period_end"]
    period_start, period_end = map(F.col, period_cols)

    def in_period(date_col: str) -> Column:
        return (F.col(date_col) >= period_start) & (F.col(date_col) < period_end)

    signups = (
        valid_customers(customers, ["dq_subscription_before_signup"])
        .select("*", F.inline(period_array))
        .filter(F.isnotnull("customerid") & in_period("signup_date"))
        .groupBy(*period_cols, "customerid")
        .agg((F.count("first_subscription_date") > 0).alias("converted"))
    )
    period_spine = customers.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(period_array)
    )
    facts = union_by_name(
        [
            period_spine,
            signups,
            subscriptions(customers).select("*", F.inline(period_array)),
        ]
    )

    active_at_start = (F.col("start_date") < period_start) & (
        F.coalesce("end_date", period_start) >= period_start
    )
    churned_early = in_period("start_date") & (
        F.datediff("end_date", "start_date") <= early_days
    )
    signed_up = F.count("converted")
    converted = F.count_if("converted")
    opening, started, ended = map(
        F.count_if, [active_at_start, in_period("start_date"), in_period("end_date")]
    )
    return facts.groupBy(*period_cols).agg(
        signed_up.alias("total_signups"),
        converted.alias("converted_customers"),
        F.try_divide(converted, signed_up).alias("trial_to_paid_conversion_rate"),
        opening.alias("opening_subscribers"),
        started.alias("new_subscribers"),
        ended.alias("cancellations"),
        (started - ended).alias("net_subscriber_growth"),
        F.try_divide(
            F.count_if(active_at_start & in_period("end_date")), opening
        ).alias("period_churn_rate"),
        F.try_divide(F.count_if(churned_early), started).alias("early_churn_rate"),
    )


def early_churn_sensitivity(
    customers: DataFrame, windows: Sequence[int] = SENSITIVITY_WINDOWS
) -> DataFrame:
    """Compute early churn for each window (in days) in a single pass over the customers."""
    aggs_per_window = [
        F.struct(
            F.lit(days).alias("window_days"),
            count_customers_where(F.col("days_to_cancel") <= days).alias(
                "early_churn_customers"
            ),
            count_customers_where("subscribed").alias("total_subscribers"),
        )
        for days in windows
    ]
    return aggregate_to_rows(
        customer_milestones(customers), aggs_per_window
    ).withColumn(
        "early_churn_rate", F.try_divide("early_churn_customers", "total_subscribers")
    )


def executive_kpi_summary(
    customers: DataFrame,
    usage: DataFrame,
    definitions: MetricDefinitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Return the headline conversion, churn, engagement and North Star KPIs in one row.

    Each KPI uses the same population as its own view, but both inputs are scanned only once.
    """
    return evaluate(
        view_sql.executive_summary,
        customers=customers,
        usage=usage,
        core_actions=definitions.core_actions,
        early_days=definitions.early_churn_days,
    )


def conversion_by_channel(customers: DataFrame) -> DataFrame:
    """Compute each channel's conversion rate and exact median time to convert over its rows."""
    return evaluate(view_sql.conversion_by_channel, customers=customers)


def label_actions(df: DataFrame, action_labels: DataFrame) -> DataFrame:
    """Add each row's ``action_label``; null for an action missing from ``action_labels``."""
    return look_up(
        df, action_labels.select("action_type_id", "action_label"), "action_type_id"
    )


def feature_adoption_by_channel(
    customers: DataFrame, usage: DataFrame, action_labels: DataFrame
) -> DataFrame:
    """Compute adoption of each action among each channel's valid customers, with action labels."""
    definition = view_sql.feature_adoption_by_channel
    return evaluate(
        definition, customers=customers, usage=usage, action_labels=action_labels
    )


def activation_funnel(
    customers: DataFrame, usage: DataFrame, core_actions: Sequence[int] = CORE_ACTIONS
) -> DataFrame:
    """Count customers per channel at each funnel stage from signup to retention.

    Each stage requires all earlier ones, so the counts never increase.
    """
    has_subscribed = F.col("first_subscription_date").isNotNull()
    customer_stages = (
        valid_customers(customers)
        .groupBy("channel", "customerid")
        .agg(
            F.bool_or(has_subscribed).alias("subscribed"),
            F.bool_or(has_subscribed & F.col("cancel_date").isNull()).alias("retained"),
        )
        .join(customer_engagement(usage, core_actions), "customerid", "left")
    )
    stage_counts = [F.count("customerid").alias("signed_up")]
    reached_stage = F.lit(True)
    for stage in ("activated", "subscribed", "core_adopted", "retained"):
        reached_stage &= F.col(stage)
        stage_counts.append(count_customers_where(reached_stage).alias(stage))
    return customer_stages.groupBy("channel").agg(*stage_counts)


def product_kpis(
    customers: DataFrame,
    usage: DataFrame,
    customer_products: DataFrame,
    products: DataFrame,
    core_actions: Sequence[int] = CORE_ACTIONS,
) -> DataFrame:
    """Compute conversion, churn and the North Star for every product in ``products``.

    An extra row with a null product covers customers who have no matching product.
    """
    valid_customer_products = customer_products.distinct().join(
        products, "product_id", "left_semi"
    )
    counts = (
        customer_milestones(customers)
        .join(customer_engagement(usage, core_actions), "customerid", "left")
        .join(valid_customer_products, "customerid", "left")
        .groupBy(F.col("product_id").alias("held_product"))
        .agg(
            F.count("customerid").alias("customers"),
            count_customers_where("subscribed").alias("subscribers"),
            count_customers_where("cancelled").alias("churned_customers"),
            count_customers_where(F.col("subscribed") & F.col("core_adopted")).alias(
                "adopters"
            ),
        )
    )
    product_dim = with_null_row(products.select("product_id", "product_name"))
    return product_dim.join(
        counts, F.col("product_id").eqNullSafe(F.col("held_product")), "left"
    ).select(
        *product_dim.columns,
        *(
            F.zeroifnull(c).alias(c)
            for c in ("customers", "subscribers", "churned_customers")
        ),
        F.try_divide("subscribers", "customers").alias("conversion_rate"),
        F.try_divide("churned_customers", "subscribers").alias("churn_rate"),
        F.try_divide("adopters", "subscribers").alias("north_star"),
    )


def customer_engagement(
    usage: DataFrame, core_actions: Sequence[int] = CORE_ACTIONS
) -> DataFrame:
    """Return ``activated`` (always true) and ``core_adopted`` for each id with positive usage."""
    positive_usage = usage.filter("total_usage > 0 AND customerid IS NOT NULL")
    return evaluate(
        view_sql.engagement, usage=positive_usage, core_actions=core_actions
    )
