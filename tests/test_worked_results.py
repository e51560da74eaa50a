"""End-to-end query results on the worked example, checked against hand-calculated rows."""

from functools import partial
from math import sqrt
from statistics import fmean

import pytest

from growth_metrics.operators import reports
from growth_metrics.operators.cleaning import clean_customers
from growth_metrics.queries import inputs, loading, streams
from tests.support import assert_rows, customer, day, make_event, write_tables
from tests.worked_example import CUSTOMERS, USAGE

JANUARY, FEBRUARY, MARCH, APRIL = (day(f"2024-0{month}-01") for month in range(1, 5))
TABLES = {
    "customers_raw": [*CUSTOMERS, CUSTOMERS[0]],
    "usage_raw": USAGE,
    "action_labels": [(1, "Create"), (3, "Share")],
    "products": [
        (1, "Lite", "Solo", 100),
        (2, "Crew", "Team", 500),
        (3, "Idle", "Team", None),
    ],
    "customer_products": [(1, 1), (2, 1), (4, 1), (1, 2), (7, 2), (3, 99)],
    "usage_events": [
        *[make_event(1, 1, "2024-01-15", action=1, count=2, product=1)] * 2,
        make_event(2, 1, "2024-01-20", action=3, product=2),
        make_event(3, 2, "2024-02-15", action=1, count=4, product=1),
        make_event(4, 4, "2024-02-01", action=3),
        make_event(5, 5, "2024-02-02", action=1, count=0),
    ],
}

TRAINING_IDS = [1, 1, 2, 3, 5, 7, 8, 10]
TENURES = [831, 831, 831, 827, 822, 800, 800, 771]


def expected_flag_scores(action, adopter_ids, adopter_score, non_adopter_score):
    return [
        (
            n,
            f"action_adopt_{action}",
            int(n in adopter_ids),
            adopter_score if n in adopter_ids else non_adopter_score,
        )
        for n in TRAINING_IDS
    ]


def expected_issues(table, total_rows, **issue_counts):
    return [
        (table, issue, n, total_rows, n / total_rows)
        for issue, n in issue_counts.items()
    ]


def test_period_start_is_inclusive_and_end_is_exclusive(table):
    rows = [
        customer(1, "2024-01-31", subscribed="2024-01-31", cancelled="2024-02-01"),
        customer(2, "2024-01-01", subscribed="2024-01-01", cancelled="2024-01-31"),
        customer(3, "2024-01-01", subscribed="2024-01-01", cancelled="2024-03-01"),
        customer(4, "2024-02-01", subscribed="2024-02-01", cancelled="2024-03-02"),
        customer(5, "2024-02-29", subscribed="2024-02-29", cancelled="2024-03-31"),
        customer(6, "2024-02-29", subscribed="2024-03-01"),
        customer(7, "2024-02-10"),
        customer(8, "2024-03-01"),
    ]
    periods = [(FEBRUARY, MARCH), (JANUARY, APRIL), (APRIL, APRIL)]
    assert_rows(
        reports.period_kpis(clean_customers(table("customers_raw", rows)), periods),
        [
            (FEBRUARY, MARCH, 4, 3, 0.75, 2, 2, 1, 1, 0.5, 0.5),
            (JANUARY, APRIL, 8, 6, 0.75, 0, 6, 5, 1, None, 0.5),
            (APRIL, APRIL, 0, 0, None, 1, 0, 0, 0, 0.0, None),
        ],
    )


def test_export_changes_are_counted_and_stored_by_key(spark, tmp_path):
    before = [customer(1), customer(2), customer(3), customer(4), customer(None)]
    after = [
        customer(2, subscribed="2025-02-01"),
        customer(3, channel="ppc"),
        *[customer(4)] * 2,
    ]
    after += [customer(None), customer(5)]
    exports = {
        "customer_snapshots": [(JANUARY, *r) for r in before]
        + [(FEBRUARY, *r) for r in after],
        "usage_snapshots": [
            *((FEBRUARY, 1, 1, 5), (FEBRUARY, 1, None, 5)),
            *((MARCH, 1, 1, 6), (MARCH, 1, None, 5), (MARCH, 1, None, -1)),
        ],
    }
    data_dir = write_tables(tmp_path, exports)
    assert_rows(
        loading.export_changes(spark, data_dir),
        [
            *(
                (FEBRUARY, "customers", 5, 6, 1, 1, 1, 3, 1),
                (FEBRUARY, "usage", 0, 2, 2, *[0] * 4),
            ),
            *(
                (MARCH, "customers", 6, 0, 0, 5, 0, 0, 0),
                (MARCH, "usage", 2, 3, 0, 0, 0, 2, 1),
            ),
        ],
    )
    changed_keys_df = spark.table(
        f"{inputs.namespace(spark, data_dir, 'changes')}.changed_keys"
    )
    assert changed_keys_df.count() == 14
    restated_df = changed_keys_df.filter("is_restated").select(
        "run_date", "source", "customerid", "change"
    )
    assert_rows(
        restated_df,
        [(FEBRUARY, "customers", 3, "changed"), (MARCH, "usage", 1, "changed")],
    )


@pytest.mark.parametrize(
    ("usage_rows", "pairs", "actions", "power_users"),
    [
        ([(1, 1, None), (1, 1, None), (1, 2, None), (1, None, 4)], 2, 2, 1),
        ([(9, 1, 5)], 1, 0, 0),
    ],
)
def test_live_view_row_counts_handle_null_metrics_and_empty_views(
    spark, tmp_path, usage_rows, pairs, actions, power_users
):
    subscribers = [customer(n, subscribed="2025-01-02") for n in (1, 1, None)]
    tables = {
        "customers_raw": [*subscribers, customer(2, channel=None)],
        "usage_raw": usage_rows,
    }
    metrics_df = streams.live_kpi_views(spark, write_tables(tmp_path, tables))
    assert_rows(
        metrics_df.filter("metric = 'row_count'").select("view_name", "value"),
        [
            *(("dim_customers_clean", 4.0), ("fct_usage_clean", float(pairs))),
            *(("kpi_signup_channel", 2.0), ("kpi_north_star_subscriber_detail", 3.0)),
            *(
                (name, 1.0)
                for name in ("kpi_conversion", "kpi_churn", "kpi_engagement_summary")
            ),
            *(
                ("kpi_feature_adoption", float(actions)),
                ("kpi_power_users", float(power_users)),
            ),
        ],
    )
