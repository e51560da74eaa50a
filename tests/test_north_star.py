"""Tests for the North Star metric and its breakdowns on the worked example."""

import pytest

from growth_metrics.operators import kpis, north_star
from growth_metrics.operators.cleaning import clean_customers
from tests.support import assert_rows, customer, collect_single_row


@pytest.fixture
def detail(customers, usage):
    return kpis.north_star_subscriber_detail(customers, usage)


def test_adoption_flags_are_false_for_subscribers_without_usage(detail):
    assert_rows(
        detail,
        [
            (1, "Ppc", False, True, True, True),
            (2, "Ppc", True, True, False, False),
            (3, "Seo", True, False, False, False),
            (5, "Unknown", False, False, False, False),
            (9, "Sales", False, True, True, True),
            (10, "Sales", False, False, False, False),
        ],
    )


def test_headline_metrics_and_churn_breakdown(detail):
    assert_rows(
        north_star.north_star_headline(detail), [(6, 2 / 6, 3 / 6, 2 / 6, 2 / 6)]
    )
    assert_rows(north_star.north_star_by_churn(detail), [(4, 2, 0.5, 0.0, 2 / 6)])


def test_benchmark_is_pooled_across_selected_channels(detail):
    filtered_df = north_star.filter_channels(detail, ["Ppc", "Seo"])
    assert_rows(
        north_star.north_star_by_channel(filtered_df),
        [("Seo", 1, 0.0, 0.0, 0.0, 1.0, 1 / 3), ("Ppc", 2, 0.5, 1.0, 0.5, 0.5, 1 / 3)],
        ordered=True,
    )


@pytest.mark.parametrize("selection", [[], set(), "Ppc"])
def test_channel_filter_rejects_empty_or_string_selection(detail, selection):
    with pytest.raises(ValueError, match="one or more channels"):
        north_star.filter_channels(detail, selection)


def test_overall_row_is_returned_when_no_subscribers_match(detail):
    metrics_df = north_star.north_star_metrics(
        north_star.filter_channels(detail, ["Radio"])
    )
    assert_rows(metrics_df, [(None, 0, *[None] * 6)])


def test_null_id_is_non_adopter_counted_overall_but_not_per_channel(table, usage):
    rows = [
        customer(None, subscribed="2025-01-02"),
        customer(1, subscribed="2025-01-02"),
    ]
    detail_df = kpis.north_star_subscriber_detail(
        clean_customers(table("customers_raw", rows)), usage
    )
    metrics_df = north_star.north_star_metrics(detail_df)
    assert_rows(
        metrics_df.select("channel", "subscribers", "adopt_action_1"),
        [("Ppc", 1, 0.5), (None, 2, 0.5)],
    )


def test_custom_core_actions_propagate_to_headline_metrics(customers, usage):
    detail_df = kpis.north_star_subscriber_detail(customers, usage, core_actions=[2])
    assert collect_single_row(north_star.north_star_headline(detail_df)) == {
        "subscribers": 6,
        "north_star": 1 / 6,
        "adopt_action_2": 1 / 6,
        "churn_proxy": 2 / 6,
    }


def test_preview_returns_lowest_customer_ids(detail):
    preview_df = north_star.subscriber_preview(detail, rows=2)
    assert_rows(preview_df, [(1, "Ppc", True), (2, "Ppc", False)], ordered=True)
