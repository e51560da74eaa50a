"""Queries that update tables incrementally from batches of events and updates."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.plans.incremental import (
    CustomerTable,
    EventStore,
    UsageTotals,
    split_into_batches,
)
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import UPDATED_CUSTOMERS_CTE
from growth_metrics.sources.scratch import scratch_path
from growth_metrics.sources.tables import read_table


def ingest_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, write each to the clean or quarantine table, and return their union."""
    store = EventStore(spark, scratch_path(spark, "event-store"))
    store.ingest(
        inputs.events(spark, data_dir), read_table(spark, data_dir, "customers_raw")
    )
    return store.read().select(
        "event_id",
        "status",
        "customerid",
        "action_type_id",
        "event_date",
        "usage_count",
        "dq_negative_usage",
        "dq_unknown_customer",
    )


INGEST_USAGE_EVENTS_SQL = """
SELECT DISTINCT event_id, CASE
           WHEN customerid IS NULL THEN 'missing_customerid'
           WHEN action_type_id IS NULL THEN 'missing_action_type_id'
           WHEN event_ts IS NULL THEN 'missing_event_ts' ELSE 'accepted' END AS status,
       customerid, action_type_id, make_timestamp(epoch_us(event_ts))::DATE AS event_date,
       e.usage_count * (e.usage_count > 0)::INT AS usage_count,
       e.usage_count < 0 AS dq_negative_usage,
       NOT EXISTS (FROM customers_raw c WHERE c.customerid = e.customerid) AS dq_unknown_customer
FROM usage_events e"""


def merge_usage_totals(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Load the usage export, merge all events into it in batches, and return the totals."""
    totals = UsageTotals(spark, scratch_path(spark, "usage-totals"))
    totals.open(read_table(spark, data_dir, "usage_raw"))
    for batch in split_into_batches(inputs.events(spark, data_dir), batches):
        totals.merge(batch)
    return totals.read()


MERGE_USAGE_TOTALS_SQL = """
SELECT customerid, action_type_id, sum(uses * (uses > 0)::INT)::BIGINT AS total_usage,
       count(event_id) AS merged_events, max(event_ts) AS last_event_ts,
       count(event_id) = count(*) AS is_new
FROM (SELECT * RENAME (total_usage AS uses) FROM usage_raw
      UNION ALL BY NAME SELECT DISTINCT * RENAME (usage_count AS uses) FROM usage_events)
WHERE customerid NOTNULL AND action_type_id NOTNULL GROUP BY customerid, action_type_id"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers, apply all upserts and deletes, and return the resulting table."""
    table = CustomerTable(spark, scratch_path(spark, "customer-table"))
    table.open(read_table(spark, data_dir, "customers_raw"))
    table.upsert(read_table(spark, data_dir, "customer_updates"))
    return table.read()


UPSERT_CUSTOMERS_SQL = f"WITH {UPDATED_CUSTOMERS_CTE} FROM updated"
