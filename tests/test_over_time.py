"""Test activity, lifecycle and marketing metrics against hand-calculated results."""

import pytest

from growth_metrics.functions.dates import calendar_periods
from growth_metrics.operators import activity, lifecycle, marketing, onboarding
from growth_metrics.operators.cleaning import clean_customers
from tests.support import assert_rows, customer, day, make_event


@pytest.fixture
def cleaned(table):
    return lambda *rows: clean_customers(table("customers_raw", rows))


@pytest.fixture
def events(table):
    """Build usage events from ``(customerid, time)`` or ``(customerid, time, action)`` tuples."""
    return lambda *rows: table(
        "usage_events", [make_event(n, *row) for n, row in enumerate(rows)]
    )


def test_trailing_window_counts_distinct_users_and_includes_empty_days(events):
    events_df = events(
        (1, "2025-01-01T00:00"),
        (1, "2025-01-02T23:59"),
        (2, "2025-01-02"),
        (1, "2025-01-06"),
    )
    counts_df = activity.trailing_active_users(events_df, {"today": 1, "three_days": 3})
    assert_rows(
        counts_df.orderBy("activity_date").drop("activity_date"),
        [(1, 1), (2, 2), (0, 2), (0, 2), (0, 0), (1, 1)],
        ordered=True,
    )


def test_weeks_start_on_monday_in_utc(events, cleaned):
    events_df = events((1, "2025-01-05T23:59:59"), (2, "2025-01-06T00:00:00"))
    weekly_df = activity.active_users_by_period(
        events_df, cleaned(customer(1)), ["week"]
    )
    assert_rows(
        weekly_df.select("period_start", "active_users", "valid_active_users"),
        [(day("2024-12-30"), 1, 1), (day("2025-01-06"), 1, 0)],
    )


def test_calendar_periods_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grains"):
        calendar_periods("signup_date", ["fortnight"])


def test_growth_accounting_classifies_new_retained_lapsed_and_returning_users(events):
    events_df = events((1, "2025-01-31"), (1, "2025-02-01"), (1, "2025-05-15"))
    assert_rows(
        activity.growth_accounting(events_df)
        .orderBy("month_start")
        .drop("month_start"),
        [
            (1, 1, 0, 0, 0),
            (1, 0, 1, 0, 0),
            (0, 0, 0, 0, 1),
            (0, 0, 0, 0, 0),
            (1, 0, 0, 1, 0),
        ],
        ordered=True,
    )


def test_cohort_retention_ends_at_snapshot_month(events, cleaned):
    customers_df = cleaned(customer(1), customer(2), customer(3, "2025-04-01"))
    events_df = events((1, "2024-12-31"), (1, "2025-03-31"), (2, "2025-04-01"))
    cohorts_df = activity.cohort_retention(
        customers_df, events_df, snapshot=day("2025-03-02")
    )
    assert_rows(
        cohorts_df.drop("cohort_month"),
        [(0, 2, 0, 0.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5)],
    )


def test_core_adoption_ignores_events_before_signup(events, cleaned):
    events_df = events((1, "2024-12-31", 1), (1, "2025-01-02", 3), (1, "2025-01-11", 1))
    adoption_df = onboarding.time_to_core_adoption(
        cleaned(customer(1), customer(2)), events_df, target_days=7
    )
    assert adoption_df.columns[3] == "reached_within_7_days"
    assert_rows(adoption_df, [("Ppc", 2, 1, 0, 10)])


def test_early_adoption_must_precede_outcome(events, cleaned):
    subscribers_df = cleaned(
        customer(1, subscribed="2025-01-01"),
        customer(2, subscribed="2025-01-01", cancelled="2025-02-01"),
        customer(3, subscribed="2025-01-01", cancelled="2025-01-31"),
    )
    events_df = events((1, "2025-01-31"), (2, "2025-02-01"), (3, "2025-01-02"))
    assert_rows(
        onboarding.early_adoption_lift(subscribers_df, events_df), [(1, 0, 1, 1.0)]
    )


def test_monthly_churn_rate_excludes_first_month_cancellations(cleaned):
    subscribers_df = cleaned(
        customer(1, subscribed="2025-01-10"),
        customer(2, subscribed="2025-01-10", cancelled="2025-03-01"),
        customer(3, subscribed="2025-03-02", cancelled="2025-03-03"),
    )
    assert_rows(
        lifecycle.monthly_subscriber_movement(subscribers_df),
        [
            (day("2025-01-01"), 0, 2, 0, 2, 2, None),
            (day("2025-02-01"), 2, 0, 0, 0, 2, 0.0),
            (day("2025-03-01"), 2, 1, 2, -1, 1, 0.5),
        ],
    )


def test_survival_curve_censors_active_subscriptions_at_snapshot(cleaned):
    subscribers_df = cleaned(
        customer(1, subscribed="2025-01-01", cancelled="2025-01-03"),
        customer(2, subscribed="2025-01-15", cancelled="2025-02-01"),
        customer(3, subscribed="2025-01-01", cancelled="2025-01-11"),
        customer(4, subscribed="2025-01-01"),
    )
    survival_df = lifecycle.subscription_survival(
        subscribers_df, snapshot=day("2025-01-20")
    )
    assert_rows(survival_df, [("Ppc", 2, 4, 1, 3 / 4), ("Ppc", 10, 2, 1, 3 / 8)])


def test_marketing_metrics_include_day_30_renewal_and_deduplicate_spend(cleaned, table):
    subscribers_df = cleaned(
        customer(1, subscribed="2025-01-01", cancelled="2025-01-30"),
        customer(2, subscribed="2025-01-01", cancelled="2025-01-31"),
    )
    expense = (1, day("2025-01-05"), " ppc", None, 250)
    credit = (2, None, "PPC", None, -50)
    spend_df = table("marketing_spend", [expense, expense, credit])
    customer_products_df = table("customer_products", [(1, 7), (2, 7), (2, 7), (2, 8)])
    products_df = table("products", [(7, "Lite", "Solo", 100)])

    roi_df = marketing.channel_return_on_spend(
        subscribers_df, customer_products_df, products_df, spend_df
    )
    assert_rows(roi_df, [("Ppc", 300, 200, 0.5)])
    assert_rows(
        marketing.channel_acquisition_cost(subscribers_df, spend_df),
        [
            ("Ppc", day("2025-01-01"), 250, 2, 2, 125.0, 125.0),
            ("Ppc", None, -50, 0, 0, None, None),
        ],
    )
