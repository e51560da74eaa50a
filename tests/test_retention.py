"""Test core action selection and the retention analysis tables for the worked example."""

from fractions import Fraction

import pytest

from growth_metrics.operators import core_actions, retention
from growth_metrics.operators.cleaning import clean_customers, clean_usage
from growth_metrics.queries import retention as queries
from tests import brute_force
from tests.brute_force import CANCELLED, ID
from tests.support import assert_rows, customer, day, sample_data_dir, read_table_rows


@pytest.fixture
def subscribers(customers_raw):
    return retention.label_subscribers(customers_raw)


def test_retention_summary_includes_rows_excluded_by_cleaning(subscribers, usage_raw):
    assert_rows(
        retention.retention_summary(subscribers, usage_raw), [(8, 3, 5, "1,2,3")]
    )


def test_lift_is_retained_minus_churned_adoption_rate(subscribers, usage_raw):
    assert_rows(
        retention.adoption_lift(subscribers, usage_raw),
        [
            (1, 1, 3, 1 / 3, 3 / 5, 3 / 5 - 1 / 3),
            (3, 1, 2, 1 / 3, 2 / 5, 2 / 5 - 1 / 3),
            (2, 1, 0, 1 / 3, 0.0, -1 / 3),
        ],
        ordered=True,
    )


def test_lift_is_null_without_churned_subscribers(subscribers, usage_raw):
    lift_df = retention.adoption_lift(subscribers.filter("churn_proxy = 0"), usage_raw)
    assert_rows(
        lift_df.select("action_type_id", "lift"), [(1, None), (2, None), (3, None)]
    )


def test_adoption_uses_net_usage_without_double_counting_duplicate_subscribers(table):
    rows = [customer(1, subscribed="2025-01-02")] * 2
    subscribers_df = retention.label_subscribers(table("customers_raw", rows))
    usage_df = table("usage_raw", [(1, 1, 5), (1, 1, -5), (1, 2, 4), (1, None, 9)])
    pivot_df = retention.usage_pivot(subscribers_df, usage_df, actions=[1, 2, 3])
    features_df = retention.adoption_features(
        subscribers_df, pivot_df, snapshot=day("2025-01-11")
    )
    assert_rows(features_df.drop(*subscribers_df.columns), [(0, 4, 0, 0, 1, 0, 10)] * 2)


def test_wide_tables_have_columns_for_every_observed_action(spark, odd, odd_dir):
    subscribers = brute_force.subscribers(odd["customers_raw"])
    net_usage = brute_force.net_usage(odd["usage_raw"])
    customer_ids = {row[ID] for row in subscribers} & net_usage.keys()
    actions = sorted(
        {action for customerid in customer_ids for action in net_usage[customerid]}
    )
    usage_cols = [f"action_usage_{action}" for action in actions]
    flag_cols = [f"action_adopt_{action}" for action in actions]

    def get_usage(customerid):
        return [net_usage.get(customerid, {}).get(action, 0) for action in actions]

    pivot_df = queries.usage_pivot_wide(spark, odd_dir)
    assert pivot_df.columns == ["customerid", *usage_cols]
    assert_rows(
        pivot_df, [(customerid, *get_usage(customerid)) for customerid in customer_ids]
    )
    assert_rows(
        queries.adoption_features_wide(spark, odd_dir).select(
            "customerid", *usage_cols, *flag_cols
        ),
        [
            (row[ID], *get_usage(row[ID]), *(int(n > 0) for n in get_usage(row[ID])))
            for row in subscribers
        ],
    )


def test_fixed_schema_tables_handle_high_action_cardinality_without_materializing(
    table,
):
    rows = [customer(1, subscribed="2025-01-02")]
    subscribers_df = retention.label_subscribers(table("customers_raw", rows))
    actions = range(1, 100_002)
    usage_df = table("usage_raw", [(1, action, 2) for action in actions])

    pivot_df = retention.fixed_usage_pivot(subscribers_df, usage_df, [1, 7, -1])
    assert_rows(pivot_df, [(1, 2, 2, 0, 2 * 99_999)])
    adopted_df = retention.list_adopted_actions(
        subscribers_df, usage_df, day("2025-01-11")
    )
    assert_rows(adopted_df, [(1, "PPC", 0, 10, ",".join(map(str, actions)))])
    assert not pivot_df.inputFiles() and not adopted_df.inputFiles()


def reference_greedy_selection(customer_rows, usage_rows):
    actions_by_customer = {}
    for customerid, action, total_usage in usage_rows:
        if None not in (customerid, action, total_usage) and total_usage > 0:
            actions_by_customer.setdefault(customerid, set()).add(action)
    valid_rows = list(
        filter(brute_force.is_valid, brute_force.subscribers(customer_rows))
    )
    churned = [
        actions_by_customer.get(row[ID], set()) for row in valid_rows if row[CANCELLED]
    ]
    retained = [
        actions_by_customer.get(row[ID], set())
        for row in valid_rows
        if not row[CANCELLED]
    ]
    if not churned or not retained:
        return []

    def compute_adopters_and_lift(action_set):
        churned_adopters, retained_adopters = (
            sum(action_set <= actions for actions in group)
            for group in (churned, retained)
        )
        return churned_adopters + retained_adopters, Fraction(
            retained_adopters, len(retained)
        ) - Fraction(churned_adopters, len(churned))

    selected, steps = set(), []
    while candidates := set().union(*churned, *retained) - selected:
        best_action = min(
            candidates,
            key=lambda action: (
                -compute_adopters_and_lift(selected | {action})[1],
                action,
            ),
        )
        selected.add(best_action)
        adopters, lift = compute_adopters_and_lift(selected)
        steps.append((len(selected), best_action, adopters, float(lift)))
    return steps


def test_core_action_selection_matches_reference_implementation(
    spark, odd_dir, empty_dir
):
    for data_dir in (sample_data_dir("sf0.01"), odd_dir, empty_dir):
        inputs = read_table_rows(data_dir, "customers_raw"), read_table_rows(
            data_dir, "usage_raw"
        )
        assert_rows(
            queries.core_action_selection(spark, data_dir),
            reference_greedy_selection(*inputs),
        )


def test_core_action_selection_breaks_ties_by_lowest_id(table):
    rows = [
        customer(1, subscribed="2025-01-02"),
        customer(2, subscribed="2025-01-02", cancelled="2025-03-01"),
    ]
    usage_df = clean_usage(
        table("usage_raw", [(1, 9, 1), (1, 4, 1), (2, 2, 1), (2, 8, 1), (2, 5, 1)])
    )
    selection_df = core_actions.core_action_selection(
        clean_customers(table("customers_raw", rows)), usage_df
    )
    without_adopters = [(3, 2, 0, 0.0), (4, 5, 0, 0.0), (5, 8, 0, 0.0)]
    assert_rows(
        selection_df, [(1, 4, 1, 1.0), (2, 9, 1, 1.0), *without_adopters], ordered=True
    )
