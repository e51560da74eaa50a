"""Tests for KPI values on the worked example, KPI parameters and approximate metrics."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from growth_metrics.definitions import MetricDefinitions
from growth_metrics.operators import kpis, power_users, reports
from growth_metrics.operators.cleaning import clean_customers, clean_usage
from growth_metrics.queries import kpis as queries
from tests.support import (
    assert_rows,
    customer,
    day,
    collect_single_row,
    run_sql,
    sample_data_dir,
    read_table_rows,
)


def test_signup_share_counts_every_row(customers):
    channels = ["Direct", "Ppc", "Sales", "Seo", "Unknown"]
    assert_rows(
        kpis.kpi_signup_channel(customers), [(channel, 2, 0.2) for channel in channels]
    )


def test_customer_in_two_channels_is_counted_in_both(table):
    rows = [
        customer(1, channel="A"),
        customer(1, channel="B"),
        customer(None, channel="C"),
    ]
    channel_mix_df = kpis.kpi_signup_channel(
        clean_customers(table("customers_raw", rows))
    )
    assert_rows(channel_mix_df, [("A", 1, 0.5), ("B", 1, 0.5), ("C", 0, 0.0)])


def test_conversion_includes_row_cancelled_before_subscription(customers):
    assert_rows(kpis.kpi_conversion(customers), [(9, 7, 7 / 9, 5)])


def test_early_churn_includes_day_30_and_excludes_day_31(customers):
    assert_rows(kpis.kpi_churn(customers), [(6, 3, 0.5, 1, 1 / 6, 3)])
    assert (
        collect_single_row(kpis.kpi_churn(customers, early_days=31))[
            "early_churn_customers"
        ]
        == 2
    )
    sensitivity_df = reports.early_churn_sensitivity(customers)
    assert_rows(sensitivity_df, [(15, 0, 6, 0.0), (30, 1, 6, 1 / 6), (45, 2, 6, 2 / 6)])


def test_average_usage_is_mean_over_rows(customers, usage):
    assert_rows(kpis.kpi_engagement_summary(customers, usage), [(5, 8, 5 / 8, 63 / 8)])


def test_feature_adoption_divides_by_all_valid_customers(customers, usage):
    adoption_df = kpis.kpi_feature_adoption(customers, usage)
    assert_rows(adoption_df, [(1, 4, 8, 0.5), (2, 1, 8, 0.125), (3, 2, 8, 0.25)])


def test_power_user_denominator_includes_zero_and_null_totals(customers, usage):
    assert_rows(kpis.kpi_power_users(customers, usage), [(20, 2, 7, 2 / 7)])
    assert (
        collect_single_row(kpis.kpi_power_users(customers, usage, percentile=90))[
            "p90_usage"
        ]
        == 30
    )


def test_exact_thresholds_and_ranking(customers, usage):
    totals_df = kpis.customer_usage_totals(customers, usage)
    assert_rows(
        power_users.power_user_sensitivity(totals_df),
        [(70, 20, 2, 7, 2 / 7), (75, 20, 2, 7, 2 / 7), (90, 30, 1, 7, 1 / 7)],
    )
    assert_rows(
        power_users.power_user_list(totals_df),
        [(4, 30, 1, 30 / 63), (1, 20, 2, 50 / 63)],
    )


def test_power_users_with_empty_or_all_null_usage(customers, usage):
    assert_rows(kpis.kpi_power_users(customers, usage.limit(0)), [])
    null_usage_df = usage.filter("total_usage IS NULL")
    assert_rows(kpis.kpi_power_users(customers, null_usage_df), [(None, 0, 2, 0.0)])
    sensitivity_df = power_users.power_user_sensitivity(
        kpis.customer_usage_totals(customers, null_usage_df)
    )
    assert_rows(
        sensitivity_df, [(percentile, None, 0, 2, 0.0) for percentile in (70, 75, 90)]
    )


def test_duplicate_customer_rows_fan_out_usage_but_not_customer_counts(table):
    customers_df = clean_customers(
        table("customers_raw", [customer(1), customer(1), customer(2)])
    )
    usage_df = clean_usage(table("usage_raw", [(1, 1, 10), (2, 1, 1)]))
    assert_rows(kpis.customer_usage_totals(customers_df, usage_df), [(1, 20), (2, 1)])
    assert_rows(kpis.kpi_engagement_summary(customers_df, usage_df), [(2, 2, 1.0, 7.0)])


def test_signup_period_includes_start_and_excludes_end(customers):
    assert_rows(
        reports.new_signups(customers, day("2024-01-05"), day("2024-02-01")), [(4,)]
    )
    assert_rows(reports.new_signups(customers, start=day("2024-02-01")), [(3,)])
    assert_rows(reports.new_signups(customers), [(10,)])


def test_executive_summary_uses_custom_definitions(customers, usage):
    definitions = MetricDefinitions(core_actions=(1,), early_churn_days=45)
    summary = collect_single_row(
        reports.executive_kpi_summary(customers, usage, definitions)
    )
    assert (summary["north_star"], summary["early_churn_rate"]) == (3 / 6, 2 / 6)


@pytest.mark.parametrize(
    "setting",
    [
        {"core_actions": ()},
        {"core_actions": (1, 1)},
        {"early_churn_days": -1},
        {"power_user_percentile": 101},
    ],
)
def test_invalid_definitions_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        MetricDefinitions(**setting)


def test_kpi_does_not_unpersist_input(customers):
    cached_df = customers.filter("customerid > 0").cache()
    kpis.kpi_churn(cached_df)
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def is_within_rank_range(
    value: int, sorted_values: list[int], min_quantile: float, max_quantile: float
) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    size = len(sorted_values)
    return (
        min_rank <= max_rank
        and min_rank <= math.ceil(max_quantile * size)
        and max_rank >= int(min_quantile * size)
    )


def test_approx_power_user_threshold_is_observed_total_within_rank_tolerance(spark):
    data_dir = sample_data_dir("sf0.1")
    totals = run_sql(queries.CUSTOMER_USAGE_TOTALS_SQL, data_dir)["total_usage_sum"]
    sorted_totals = sorted(totals.drop_null().to_pylist())
    kpi = collect_single_row(queries.kpi_power_users(spark, data_dir))
    assert is_within_rank_range(kpi["p75_usage"], sorted_totals, 0.749, 0.751)
    assert kpi["power_users"] == sum(
        total >= kpi["p75_usage"] for total in sorted_totals
    )
    assert kpi["active_usage_customers"] == len(totals)


def test_approx_usage_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_dir
):
    for data_dir in (sample_data_dir("sf0.1"), odd_dir):
        usage_by_action = defaultdict(list)
        quantiles_by_action = defaultdict(list)
        for _, action, total_usage in read_table_rows(data_dir, "usage_raw"):
            if total_usage and total_usage > 0:
                usage_by_action[action].append(total_usage)
        for row in (
            queries.usage_quantiles_by_action(spark, data_dir)
            .orderBy("percentile")
            .collect()
        ):
            assert row.usage_rows == len(usage_by_action[row.action_type_id])
            quantiles_by_action[row.action_type_id].append(row.usage_value)

        assert quantiles_by_action.keys() == usage_by_action.keys()
        for action, quantiles in quantiles_by_action.items():
            sorted_values = sorted(usage_by_action[action])
            assert len(quantiles) == 101 and quantiles == sorted(quantiles)
            assert (quantiles[0], quantiles[100]) == (
                sorted_values[0],
                sorted_values[-1],
            )
            for p, value in enumerate(quantiles):
                assert is_within_rank_range(
                    value, sorted_values, (p - 0.1) / 100, (p + 0.1) / 100
                )


def test_approx_quantiles_preserve_values_beyond_double_precision(table):
    counts = [2**53 + 1 + 4 * n for n in range(300)]
    usage_df = table(
        "usage_raw", [(n, None, total_usage) for n, total_usage in enumerate(counts)]
    )
    quantiles = [
        row.usage_value
        for row in power_users.usage_quantiles_by_action(usage_df).collect()
    ]
    assert len(quantiles) == 101 and {counts[0], counts[-1]} <= set(quantiles) <= set(
        counts
    )

    customers_df = clean_customers(table("customers_raw", map(customer, range(300))))
    kpi = collect_single_row(kpis.kpi_power_users(customers_df, usage_df))
    assert (kpi["p75_usage"], kpi["power_users"]) == (counts[224], 76)
