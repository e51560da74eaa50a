"""Headline KPIs, computed from the ``customers`` and ``usage`` tables produced by ``cleaning``.

Customer counts are distinct non-null ids, and a ratio with a zero denominator is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.definitions import (
    CORE_ACTIONS,
    EARLY_CHURN_DAYS,
    POWER_USER_PERCENTILE,
)
from growth_metrics.operators import view_sql
from growth_metrics.operators.view_sql import evaluate


def customer_milestones(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate valid rows to one row per ``by`` group and customer id, including the null id.

    The result has the ``valid_rows`` count, whether any row is ``subscribed`` or ``cancelled``,
    and the minimum ``days_to_cancel``.
    """
    return evaluate(view_sql.milestones, customers=customers, by=by)


def kpi_signup_channel(customers: DataFrame) -> DataFrame:
    """Compute the acquisition mix over all rows. An id seen in two channels counts in both."""
    return evaluate(view_sql.signup_channel, customers=customers)


def kpi_conversion(customers: DataFrame) -> DataFrame:
    """Compute trial-to-paid conversion and the median days from signup to subscription.

    Only rows with a subscription before signup are excluded; an invalid cancellation date does not
    invalidate a conversion.
    """
    return evaluate(view_sql.conversion, customers=customers)


def kpi_churn(
    customers: DataFrame, early_days: int = EARLY_CHURN_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute churn, early churn and net subscriber growth.

    Early churn is a cancellation within ``early_days`` of subscribing (inclusive).
    A cancellation without a subscription counts as churn, so the churn rate can exceed 1.
    """
    return evaluate(view_sql.churn, customers=customers, early_days=early_days, by=by)


def kpi_engagement_summary(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute the share of valid customers with any positive usage, and the mean positive usage.

    ``avg_usage_per_active_user`` is a mean over usage rows, not over users.
    """
    return evaluate(view_sql.engagement_summary, customers=customers, usage=usage)


def kpi_feature_adoption(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute the adoption rate among all valid customers for each action in their usage."""
    return evaluate(view_sql.feature_adoption, customers=customers, usage=usage)


def customer_usage_totals(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Sum usage for each valid customer with a usage row; null if all their counts are null.

    An id with several valid rows fans out in the join, so its usage is counted once per row.
    ``diagnostics.check_join_inflation`` reports the affected ids.
    """
    return evaluate(view_sql.usage_totals, customers=customers, usage=usage)


def kpi_power_users(
    customers: DataFrame, usage: DataFrame, percentile: int = POWER_USER_PERCENTILE
) -> DataFrame:
    """Compute the share of customers with total usage at or above the approximate ``percentile``.

    Ties are included. The result is empty if no valid customer has a usage row.
    """
    return evaluate(
        view_sql.power_users, customers=customers, usage=usage, percentile=percentile
    )


def core_action_usage(
    usage: DataFrame, core_actions: Sequence[int] = CORE_ACTIONS
) -> DataFrame:
    """Sum usage of each core action per customer id. Rows for other actions contribute 0."""

    def sum_action_usage(action: int) -> Column:
        action_usage = F.when(
            F.col("action_type_id") == action, F.col("total_usage")
        ).otherwise(0)
        return F.sum(action_usage).alias(f"usage_action_{action}")

    return usage.groupBy("customerid").agg(*map(sum_action_usage, core_actions))


def north_star_subscriber_detail(
    customers: DataFrame,
    usage: DataFrame,
    core_actions: Sequence[int] = CORE_ACTIONS,
    folded: bool = False,
) -> DataFrame:
    """Return each valid subscriber row with its channel, churn flag and core-action adoption.

    ``north_star_both_core`` is true if every core action was adopted, and false with no usage.
    With ``folded``, duplicate rows collapse into one with a ``row_count``, which is cheaper to
    aggregate.
    """
    definition = (
        view_sql.folded_subscriber_detail if folded else view_sql.subscriber_detail
    )
    return evaluate(
        definition, customers=customers, usage=usage, core_actions=core_actions
    )
