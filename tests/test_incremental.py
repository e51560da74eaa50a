"""Tests that incremental merge results are unaffected by batch boundaries, replays and failures."""

import random

import pytest

from growth_metrics.plans.incremental import (
    ActivitySketches,
    CustomerTable,
    EventStore,
    UsageTotals,
    split_into_batches,
)
from growth_metrics.queries import incremental
from growth_metrics.queries.activity import active_users_estimate
from growth_metrics.queries.shared_sql import ACTIVE_EVENTS_CTE
from growth_metrics.schemas import MissingColumnError
from tests.support import (
    assert_rows,
    customer,
    make_event,
    parse_utc_timestamp,
    collect_rows,
    run_sql,
    sample_data_dir,
    stopping_before_write_to,
)

EXACT_ACTIVE_USERS_SQL = f"""
WITH {ACTIVE_EVENTS_CTE}
SELECT grain, date_trunc(grain, day)::DATE, count(DISTINCT day), count(DISTINCT customerid)
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM active) GROUP BY 1, 2"""


def split_into_thirds(rows):
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


def test_ingest_retry_after_failure_does_not_duplicate_events(
    spark, tmp_path, table, odd, odd_dir
):
    customers_raw = table("customers_raw", odd["customers_raw"])
    store = EventStore(spark, tmp_path)
    store.ingest(
        table("usage_events", split_into_thirds(odd["usage_events"])[0]), customers_raw
    )
    all_events_df = table("usage_events", odd["usage_events"])
    with stopping_before_write_to("quarantine"):
        store.ingest(all_events_df, customers_raw)
    store.ingest(all_events_df, customers_raw)

    expected = run_sql(incremental.INGEST_USAGE_EVENTS_SQL, odd_dir)
    assert_rows(store.read().select(expected.column_names), expected)
    assert_rows(store.accepted.read().select("status").distinct(), [("accepted",)])
    assert store.quarantine.read().filter("status = 'accepted'").isEmpty()


def test_ingest_rejects_events_with_missing_column(
    spark, tmp_path, table, customers_raw
):
    events_df = table("usage_events", [make_event(1, 1, "2025-01-01")]).drop(
        "product_id"
    )
    with pytest.raises(MissingColumnError, match="product_id"):
        EventStore(spark, tmp_path).ingest(events_df, customers_raw)
    assert not list(tmp_path.iterdir())


def test_totals_recover_without_redelivery_of_failed_batch(
    spark, tmp_path, table, odd, odd_dir
):
    first_df, second_df, third_df = (
        table("usage_events", rows) for rows in split_into_thirds(odd["usage_events"])
    )
    totals = UsageTotals(spark, tmp_path)
    totals.open(table("usage_raw", odd["usage_raw"]))
    totals.merge(first_df)
    with stopping_before_write_to("totals"):
        totals.merge(second_df)

    restarted_totals = UsageTotals(spark, tmp_path)
    restarted_totals.open(table("usage_raw", odd["usage_raw"]))
    restarted_totals.merge(third_df)
    restarted_totals.merge(first_df)
    assert_rows(
        restarted_totals.read(), run_sql(incremental.MERGE_USAGE_TOTALS_SQL, odd_dir)
    )


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, table, odd, odd_dir
):
    customers = CustomerTable(spark, tmp_path)
    customers.open(table("customers_raw", odd["customers_raw"]))
    batches = split_into_thirds(odd["customer_updates"])
    for rows in [*batches, batches[0]]:
        customers.upsert(table("customer_updates", rows))
    assert_rows(customers.read(), run_sql(incremental.UPSERT_CUSTOMERS_SQL, odd_dir))


def test_tombstone_survives_compaction_and_only_newer_updates_override_it(
    spark, tmp_path, table
):
    def make_update(update_id, updated_at, is_deleted):
        return table(
            "customer_updates",
            [(update_id, parse_utc_timestamp(updated_at), is_deleted, *customer(1))],
        )

    customers = CustomerTable(spark, tmp_path)
    customers.open(table("customers_raw", [customer(1), customer(1), customer(None)]))
    customers.upsert(make_update(1, "2026-04-20", is_deleted=True))
    customers.versions.compact()
    customers.upsert(make_update(2, "2026-04-19", is_deleted=False))
    assert_rows(customers.read(), [(*customer(None), None)])
    customers.upsert(make_update(3, "2026-04-20", is_deleted=False))
    assert_rows(customers.read(), [(*customer(None), None), (*customer(1), 3)])


def test_split_into_batches_includes_each_event_exactly_once(table, odd):
    batches = split_into_batches(table("usage_events", odd["usage_events"]), 7)
    assert len(batches) == 7
    assert_rows(
        [row for batch in batches for row in collect_rows(batch)], odd["usage_events"]
    )


def assert_estimates(estimates_df, data_dir):
    expected = sorted(collect_rows(run_sql(EXACT_ACTIVE_USERS_SQL, data_dir)))
    for actual_row, (*period, user_count) in zip(
        sorted(collect_rows(estimates_df)), expected, strict=True
    ):
        assert actual_row == (*period, pytest.approx(user_count, rel=0.03))


def test_sketches_estimate_active_users_within_three_percent(spark, empty_dir):
    for data_dir in (sample_data_dir("sf0.1"), empty_dir):
        assert_estimates(active_users_estimate(spark, data_dir), data_dir)


def test_sketches_merge_by_day_across_batches(spark, tmp_path, table, odd, odd_dir):
    sketches = ActivitySketches(spark, tmp_path)
    for rows in split_into_thirds(odd["usage_events"]):
        sketches.add(table("usage_events", rows))
    assert_estimates(sketches.estimate(), odd_dir)
