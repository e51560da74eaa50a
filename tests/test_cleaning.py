"""Tests for channel normalization, data quality flags and clamping of negative usage."""

import pytest

from growth_metrics.operators import cleaning
from growth_metrics.schemas import USAGE_SCHEMA, MissingColumnError, conform_schema
from tests.odd_data import CHANNELS
from tests.support import assert_rows, customer, day

LABELS = {
    "PPC": "Ppc",
    "\t ppc\N{NO-BREAK SPACE}": "Ppc",
    "PAID  social": "Paid  Social",
    "paid-SOCIAL\tads": "Paid-social\tads",
    "ÉVÉNEMENT": "Événement",
    "партнёр": "Партнёр",
    "თბილისი": "Თბილისი",
    "ǆep  ßTRASSE İZMİR": "Ǆep  Sstrasse İzmi\u0307r",
    "\N{IDEOGRAPHIC SPACE}\n": "Unknown",
    "": "Unknown",
    None: "Unknown",
}


def test_channels_are_trimmed_and_title_cased(table):
    raw_df = table(
        "customers_raw", [customer(n, channel=text) for n, text in enumerate(LABELS)]
    )
    cleaned_df = cleaning.clean_customers(raw_df).select("customerid", "channel")
    assert_rows(cleaned_df, enumerate(LABELS.values()))


def test_clean_customers_is_idempotent(table):
    raw_channels = [*CHANNELS, "ßTRASSE", "ΟΔΟΣ"]
    cleaned_df = cleaning.clean_customers(
        table("customers_raw", [customer(1, channel=text) for text in raw_channels])
    )
    assert_rows(cleaning.clean_customers(cleaned_df), cleaned_df)


@pytest.mark.parametrize(
    ("flag", "flagged"),
    [
        ("dq_missing_signup_date", 9),
        ("dq_subscription_before_signup", 7),
        ("dq_cancel_before_subscription", 8),
    ],
)
def test_each_dq_flag_marks_one_customer_and_is_never_null(customers, flag, flagged):
    assert_rows(
        customers.select("customerid", flag), [(n, n == flagged) for n in range(1, 11)]
    )


def test_usage_flags_are_computed_from_raw_values(table):
    raw_df = table("usage_raw", [(1, 1, -2), (2, 1, None), (3, 1, 0), (4, 1, 2**40)])
    assert_rows(
        cleaning.clean_usage(raw_df).drop("customerid", "action_type_id"),
        [
            (0, False, True),
            (None, True, None),
            (0, False, False),
            (2**40, False, False),
        ],
    )


def test_exclusion_flags_are_configurable(customers):
    assert cleaning.valid_customers(customers).count() == 8
    assert (
        cleaning.valid_customers(customers, ["dq_subscription_before_signup"]).count()
        == 9
    )
    assert cleaning.valid_customers(customers, []).count() == 10


def test_subscriptions_are_deduplicated_by_customer_id(table):
    rows = [
        customer(1, subscribed="2025-03-01"),
        customer(1, subscribed="2025-02-01", cancelled="2025-02-10"),
        customer(1, subscribed="2024-01-01", cancelled="2026-01-01"),
        customer(None, subscribed="2025-03-01"),
    ]
    actual_df = cleaning.subscriptions(
        cleaning.clean_customers(table("customers_raw", rows))
    )
    assert_rows(actual_df, [(1, day("2025-02-01"), day("2025-02-10"))])


def test_conform_schema_reorders_renames_casts_and_drops_columns(spark):
    raw_df = spark.sql(
        "SELECT '7' AS total_usage, 'x' AS tag, 3 AS action_type_id, 1 AS CUSTOMERID"
    )
    conformed_df = conform_schema(raw_df, USAGE_SCHEMA)
    assert conformed_df.schema.simpleString() == USAGE_SCHEMA.simpleString()
    assert_rows(conformed_df, [(1, 3, 7)])


def test_conform_schema_raises_on_missing_column(usage_raw):
    with pytest.raises(MissingColumnError, match="total_usage"):
        conform_schema(usage_raw.drop("total_usage"), USAGE_SCHEMA)
