"""Acquisition cost and ROI per channel, from cleaned ``customers`` and marketing ``spend``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.definitions import SNAPSHOT_DATE
from growth_metrics.functions.channels import normalize_channel
from growth_metrics.functions.dates import month_start
from growth_metrics.operators.cleaning import subscriptions, valid_customers
from growth_metrics.operators.joins import look_up

BILLING_PERIOD_DAYS = 30


def monthly_spend(spend: DataFrame) -> DataFrame:
    """Deduplicate spend records and compute ``spend_cents`` per reporting channel and month."""
    return (
        spend.select("spend_id", "channel", "spend_date", "amount_cents")
        .distinct()
        .groupBy(
            normalize_channel().alias("channel"),
            month_start("spend_date").alias("month_start"),
        )
        .agg(F.sum("amount_cents").alias("spend_cents"))
    )


def channel_acquisition_cost(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute spend per signup and per new subscriber, by channel and month.

    Spend records without a date are reported under a null month.
    """
    milestones = F.array(
        month_start("signup_date"), month_start("first_subscription_date")
    )
    acquisitions = (
        valid_customers(customers)
        .filter("customerid IS NOT NULL")
        .select(
            "customerid",
            "channel",
            F.posexplode(milestones).alias("step", "month_start"),
        )
        .filter("month_start IS NOT NULL")
        .distinct()
        .groupBy("channel", "month_start")
        .agg(
            F.count_if(F.col("step") == 0).alias("new_signups"),
            F.count_if(F.col("step") == 1).alias("new_subscribers"),
        )
    )
    return (
        monthly_spend(spend)
        .join(acquisitions, ["channel", "month_start"], "full")
        .fillna(0)
        .withColumn("cents_per_signup", F.try_divide("spend_cents", "new_signups"))
        .withColumn(
            "cents_per_subscriber", F.try_divide("spend_cents", "new_subscribers")
        )
    )


def channel_return_on_spend(
    customers: DataFrame,
    customer_products: DataFrame,
    products: DataFrame,
    spend: DataFrame,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compare each channel's list-price subscription revenue up to the snapshot with its spend.

    A subscription is charged for all its customer's products on its first day and then once per
    billing period. ``roi`` is null unless the channel's spend is positive.
    """
    prices = (
        look_up(customer_products.distinct(), products, "product_id", "inner")
        .groupBy("customerid")
        .agg(F.sum("monthly_price_cents").alias("charge_cents"))
    )
    billed_days = F.datediff(F.least("end_date", F.lit(snapshot)), "start_date")
    n_charges = F.floor(billed_days / BILLING_PERIOD_DAYS) + 1
    revenue = (
        subscriptions(customers, by=["channel"])
        .join(prices, "customerid", "left")
        .groupBy("channel")
        .agg(
            F.sum(F.greatest(n_charges, F.lit(0)) * F.col("charge_cents")).alias(
                "revenue_cents"
            )
        )
    )
    costs = (
        monthly_spend(spend)
        .groupBy("channel")
        .agg(F.sum("spend_cents").alias("spend_cents"))
    )
    cost = F.col("spend_cents")
    return (
        revenue.join(costs, "channel", "full")
        .fillna(0)
        .withColumn("roi", F.when(cost > 0, (F.col("revenue_cents") - cost) / cost))
    )
