"""Test the query plan properties needed to scale to large, skewed datasets."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from growth_metrics.operators import (
    activity,
    changes,
    hot_keys,
    kpis,
    retention,
    snapshots,
)
from growth_metrics.operators.cleaning import clean_customers, clean_usage
from growth_metrics.operators.copies import collapse_duplicates, expand_duplicates
from growth_metrics.operators.joins import look_up
from growth_metrics.operators.ranking import running_totals
from growth_metrics.plans.incremental import MERGED_EVENTS_SCHEMA
from growth_metrics.queries import all_queries
from growth_metrics.sources import event_table
from tests.support import (
    assert_rows,
    customer,
    day,
    make_event,
    get_final_plan,
    run_sql,
    sample_data_dir,
    get_reference_sql,
    write_tables,
)

# Make Spark plan queries on the small test tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def nothing_is_small(with_settings):
    with with_settings(LARGE_SCALE_CONF):
        yield


def execute_and_get_plan(df) -> str:
    df.collect()
    return get_final_plan(df)


@pytest.fixture
def skewed(spark):
    """Return customers with a third of the rows sharing one ID, and usage for every ID."""
    ids_df = spark.range(0, 60_000, numPartitions=8)
    customers_df = ids_df.selectExpr(
        "if(id % 3 = 0, 7, id) AS customerid",
        "DATE '2025-01-01' AS signup_date",
        "sha1(string(id)) AS channel",
        "DATE '2025-01-02' AS first_subscription_date",
        "date(NULL) AS cancel_date",
    )
    return customers_df, ids_df.selectExpr(
        "id customerid", "1L action_type_id", "1L total_usage"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_for_hot_key(skewed, how):
    customers_df, usage_df = skewed
    joined_df = look_up(
        customers_df, usage_df.groupBy("customerid").count(), "customerid", how
    )
    assert "skew=true" in execute_and_get_plan(
        joined_df.agg(*map(F.max, joined_df.columns))
    )


def test_partitions_stay_balanced_with_heavily_duplicated_rows(skewed):
    raw_df = skewed[0].withColumn("channel", F.lit("PPC"))
    usage_df = skewed[1]
    subscribers_df = retention.label_subscribers(raw_df)
    for df in (
        kpis.north_star_subscriber_detail(
            clean_customers(raw_df), clean_usage(usage_df)
        ),
        retention.adoption_features(
            subscribers_df, retention.usage_pivot(subscribers_df, usage_df, [1])
        ),
        changes.current_customers(changes.as_customer_versions(raw_df)),
    ):
        partitions_df = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        total_rows, max_partition_rows = partitions_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert total_rows == 60_000 and max_partition_rows < 2 * total_rows / 32


def test_collapse_and_expand_duplicates_round_trip(table):
    rows = [(n or None, None, n) for n in range(30) for _ in range(n + 1)]
    collapsed_df = collapse_duplicates(table("usage_raw", rows))
    assert collapsed_df.count() == 30
    assert_rows(expand_duplicates(collapsed_df), rows)


def test_running_totals_accumulate_across_range_partitions(table):
    rng = random.Random(0)
    rows = [(n, 1, rng.choice([None, -3, 1, 2**40])) for n in range(500)]
    totals = list(accumulate(total_usage or 0 for *_, total_usage in reversed(rows)))
    result_df = running_totals(
        table("usage_raw", rng.sample(rows, 500)),
        [F.desc("customerid")],
        {"uses": F.col("total_usage")},
    )
    assert len(result_df.inputFiles()) > 8
    assert "SinglePartition" not in execute_and_get_plan(result_df)
    assert_rows(
        result_df,
        [(*row, n, totals[-1]) for row, n in zip(reversed(rows), totals, strict=True)],
    )


@pytest.mark.parametrize(
    ("name", "large_table"),
    [
        ("executive_kpi_summary", "usage_raw"),
        ("kpi_feature_adoption", "usage_raw"),
        ("kpi_power_users", "usage_raw"),
        ("north_star_by_channel", "usage_raw"),
        ("north_star_dashboard", "usage_raw"),
        ("adoption_lift", "usage_raw"),
        ("kpi_signup_channel", "customers_raw"),
        ("monthly_subscriber_movement", "customers_raw"),
        ("active_users_by_period", "usage_events"),
        ("cohort_retention", "usage_events"),
        ("early_adoption_lift", "usage_events"),
        ("product_usage_rollup", "usage_events"),
    ],
)
def test_query_scans_large_table_once_without_forced_broadcast(
    spark, name, large_table
):
    plan = execute_and_get_plan(all_queries()[name](spark, sample_data_dir("sf0.01")))
    assert len(re.findall(rf"FileScan.*/{large_table}\.parquet", plan)) == 1
    assert "Broadcast" not in plan


def test_active_user_counts_avoid_grouping_by_user_and_period(table, customers):
    dates = ["2025-01-30", "2025-01-31", "2025-02-01", "2025-02-03", "2025-02-04"]
    events_df = table(
        "usage_events", [make_event(n, 1, date) for n, date in enumerate(dates)] * 2
    )
    result_df = activity.active_users_by_period(events_df, customers)
    assert not re.search(
        r"keys=\[[^\]]*customerid[^\]]*period_start", execute_and_get_plan(result_df)
    )
    expected = [("day", 1)] * 5 + [("week", 1), ("month", 1)] * 2
    assert_rows(result_df.select("grain", "active_users"), expected)


@pytest.mark.parametrize("name", ["active_users_by_period", "product_usage_rollup"])
def test_partition_count_scales_with_event_count(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(activity, "EVENTS_PER_TASK", 10, raising=False)
    num_partitions = 5 * spark.sparkContext.defaultParallelism
    events = [make_event(n, 1, "2025-01-01") for n in range(10 * num_partitions)]
    plan = execute_and_get_plan(
        all_queries()[name](spark, write_tables(tmp_path, {"usage_events": events}))
    )
    assert re.findall(r"hashpartitioning\(event_id[^)]*, (\d+)\)", plan) == [
        str(num_partitions)
    ]


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_plan_shuffle_sizes_by_row_count_and_detects_hot_key(spark, hot_id):
    df = spark.range(400_000).selectExpr(f"if(id % 5 = 0, {hot_id}, id) AS customerid")
    num_partitions, is_hot = hot_keys.plan_shuffle(
        df, ["customerid"], rows_per_task=400
    )
    assert num_partitions == 1000
    assert df.filter(~is_hot).filter(f"customerid <=> {hot_id}").isEmpty()
    assert 80_000 <= df.filter(is_hot).count() < 80_200


def test_export_changes_matches_sql_for_hot_and_regular_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 10)
    jan, feb, mar = (day(f"2025-0{month}-01") for month in (1, 2, 3))
    customers, usage = [], []
    for key, num_rows in ((None, 20), (7, 20), (8, 1)):
        customers += [
            (jan, *customer(key)),
            (feb, *customer(key, None, None)),
        ] * num_rows
        customers += [(mar, *customer(key, None, None))] * (num_rows + 1)
        usage += [
            (jan, key, None, 5),
            (jan, key, None, None),
            (feb, key, None, -1),
        ] * num_rows
        usage += [
            (run_date, key, 1, count)
            for run_date in (jan, feb)
            for count in range(num_rows)
        ]
    data_dir = write_tables(
        tmp_path, {"customer_snapshots": customers, "usage_snapshots": usage}
    )
    query = all_queries()["export_changes"]
    assert_rows(query(spark, data_dir), run_sql(get_reference_sql(query), data_dir))


def test_rollup_balances_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(activity, "EVENTS_PER_TASK", 20_000)
    events_df = spark.range(400_000).selectExpr(
        "id AS event_id",
        "if(id % 5 = 0, 7, id) AS customerid",
        "1L AS usage_count",
        "TIMESTAMP '2025-01-15' AS event_ts",
    )
    usage_df = activity._sum_usage_by(
        events_df, "customerid", "month_start", sliced=True
    )
    partitions_df = (
        usage_df.withColumn("task", F.spark_partition_id()).groupBy("task").sum("uses")
    )
    sizes = [size for _, size in partitions_df.collect()]
    assert sum(sizes) == 400_000 and max(sizes) < 1.25 * 400_000 / len(sizes)


@pytest.mark.parametrize("hot_key_rows", [10, 1000])
def test_rollup_handles_edge_case_events_with_and_without_salting(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", hot_key_rows)
    product_ids = [1, 2, 3, 99, None] * 4
    events = [
        make_event(n, 7, "2025-01-01", product=product)
        for n, product in enumerate(product_ids)
    ] * 2
    events += [
        make_event(50, 8, "2025-01-31", count=count, product=2)
        for count in (3, 4, 0, None)
    ]
    events += [make_event(51, 9, "2025-01-02"), make_event(52, None, "2025-01-02")]
    events += [make_event(53, 10, None, received="2025-01-02")]
    products = [(1, "Lite", "Solo", 1), (2, "Plus", "Solo", 2), (3, "Beta", None, 3)]
    data_dir = write_tables(tmp_path, {"usage_events": events, "products": products})
    assert_rows(
        all_queries()["product_usage_rollup"](spark, data_dir).drop("month_start"),
        [
            *(("product", "Solo", 1, 1, 4), ("product", "Solo", 2, 2, 11)),
            *(("product", "Unknown", product, 1, 4) for product in (3, 99)),
            *(("product", "Unknown", None, 2, 5), ("all", None, None, 3, 28)),
            *(("family", "Solo", None, 2, 15), ("family", "Unknown", None, 2, 13)),
        ],
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = execute_and_get_plan(
        all_queries()["time_to_core_adoption"](spark, sample_data_dir("sf0.001"))
    )
    (scan,) = re.findall(r"FileScan.*/usage_events\.parquet.*", plan)
    assert "In(action_type_id, [1,3])" in scan and "GreaterThan(usage_count,0)" in scan
    assert "event_id" not in scan and "received_ts" not in scan


def test_stored_keys_returns_all_keys_only_for_high_volume_days(
    spark, tmp_path, table, monkeypatch
):
    def make_events_df(**ids_by_month):
        dates = {
            "january": "2025-01-01",
            "february": "2025-02-01",
            "march": "2025-03-01",
        }
        rows = [
            make_event(n, 1, dates[month])
            for month, ids in ids_by_month.items()
            for n in ids
        ]
        return changes.with_event_dates(table("usage_events", rows))

    monkeypatch.setattr(event_table, "MAX_BROADCAST_KEYS", 2)
    event_store = event_table.EventTable(
        spark, tmp_path, MERGED_EVENTS_SCHEMA, "received_date"
    )
    event_store.admit(0, make_events_df(january=[1, 2], february=[3, 4], march=[5, 6]))
    batch_df = make_events_df(january=[1], march=[6, 7, 8])

    candidates_df = event_store.stored_keys(batch_df, ["event_id"])
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 2025-03-01",
        execute_and_get_plan(candidates_df),
    )
    assert_rows(candidates_df, [(1,), (5,), (6,)])
    assert_rows(event_store.admit(1, batch_df).select("event_id"), [(7,), (8,)])


def test_stored_keys_skips_broadcast_join_for_backlog_of_new_days(
    spark, tmp_path, table, monkeypatch
):
    def make_events_df(dates_by_id):
        rows = [make_event(n, 1, date) for n, date in dates_by_id.items()]
        return changes.with_event_dates(table("usage_events", rows))

    monkeypatch.setattr(event_table, "MAX_BROADCAST_KEYS", 3)
    event_store = event_table.EventTable(
        spark, tmp_path, MERGED_EVENTS_SCHEMA, "received_date"
    )
    event_store.admit(0, make_events_df({1: "2025-01-01", 2: "2025-01-02", 3: None}))
    new_dates_by_id = dict.fromkeys([5, 6, 7], "2025-01-03")
    batch_df = make_events_df(
        {2: "2025-01-02", 3: None, 4: "2025-01-02", **new_dates_by_id}
    )

    candidates_df = event_store.stored_keys(batch_df, ["event_id"])
    assert "Join" not in execute_and_get_plan(candidates_df)
    assert_rows(candidates_df, [(2,), (3,)])
    assert_rows(
        event_store.admit(1, batch_df).select("event_id"), [(4,), (5,), (6,), (7,)]
    )
