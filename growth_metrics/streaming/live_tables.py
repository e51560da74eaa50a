"""Streaming jobs that update the tables underlying the published views.

In a live namespace, ``customers_raw`` and ``usage_raw`` are views that merge the stored batches of
these jobs. After each batch the view is replaced by one that includes it. This only changes the
catalog, so each batch becomes visible atomically to SQL users in any session, without a reload.
"""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import view_sql
from growth_metrics.plans.incremental import CustomerTable, UsageTotals
from growth_metrics.sources.catalog import (
    create_namespace,
    register_batches,
    replace_view,
)
from growth_metrics.streaming.job import StreamingJob


class LiveCustomers(StreamingJob):
    """Upserts customer updates and publishes the result as ``<namespace>.customers_raw``."""

    def __init__(self, spark: SparkSession, store: str, namespace: str) -> None:
        super().__init__(store)
        self.spark, self.namespace = spark, namespace
        self.customers = CustomerTable(spark, store)

    def open(self, customers_raw: DataFrame) -> None:
        """Load the initial customer snapshot (skipped on restart) and publish the view."""
        create_namespace(self.spark, self.namespace)
        self.customers.open(customers_raw)
        self._publish()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.customers.upsert(batch, batch_id)
        self._publish()

    def read(self) -> DataFrame:
        return self.customers.read()

    def _publish(self) -> None:
        versions = register_batches(
            self.customers.versions, self.namespace, "customer_batches"
        )
        replace_view(
            self.spark,
            self.namespace,
            "customers_raw",
            view_sql.live_customers(versions),
        )


class LiveUsage(StreamingJob):
    """Aggregates deduplicated usage events and publishes the totals as ``<namespace>.usage_raw``."""

    def __init__(self, spark: SparkSession, store: str, namespace: str) -> None:
        super().__init__(store)
        self.spark, self.namespace = spark, namespace
        self.usage = UsageTotals(spark, store)

    def open(self, usage_raw: DataFrame) -> None:
        """Load the initial usage snapshot (skipped on restart) and publish the view."""
        create_namespace(self.spark, self.namespace)
        self.usage.open(usage_raw)
        self._publish()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.usage.merge(batch)
        self._publish()

    def read(self) -> DataFrame:
        return self.usage.read()

    def _publish(self) -> None:
        totals = register_batches(self.usage.totals, self.namespace, "usage_batches")
        replace_view(
            self.spark, self.namespace, "usage_raw", view_sql.live_usage(totals)
        )
