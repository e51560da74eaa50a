"""Streaming job that maintains subscriber and churn metrics from customer updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.operators.cleaning import clean_customers
from growth_metrics.operators.kpis import customer_milestones
from growth_metrics.plans.incremental import CustomerTable
from growth_metrics.schemas import BIGINT, STRING, build_schema
from growth_metrics.sources.batch_table import INITIAL_BATCH_ID, BatchTable, sum_by_key
from growth_metrics.sources.scratch import materialize
from growth_metrics.streaming.job import StreamingJob

CHANNEL_METRICS_SCHEMA = build_schema(
    channel=STRING, customers=BIGINT, total_subscribers=BIGINT, churned_customers=BIGINT
)


class LiveChurn(StreamingJob):
    """Upserts each batch into ``customers`` and updates the per-channel metrics in ``figures``.

    Only the customers in a batch are recomputed: their previous contribution is subtracted and
    their new contribution is added.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(store)
        self.customers = CustomerTable(spark, store)
        sum_by_channel = sum_by_key(CHANNEL_METRICS_SCHEMA, "channel")
        self.figures = BatchTable(
            spark, f"{store}/figures", CHANNEL_METRICS_SCHEMA, sum_by_channel
        )

    def open(self, customers_raw: DataFrame) -> None:
        """Write the initial customer snapshot and its metrics. This is a no-op on restart."""
        self.customers.open(customers_raw)
        initial_deltas = _metric_deltas(
            self.customers.versions.read_batch(INITIAL_BATCH_ID), sign=1
        )
        self.figures.append(INITIAL_BATCH_ID, self.figures.merge(initial_deltas))

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.figures.has_batch(INITIAL_BATCH_ID):
            raise RuntimeError(
                "Call open() with the customers before starting the stream"
            )
        return stream

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.customers.upsert(batch, batch_id)
        versions = self.customers.versions
        updates = versions.read_batch(batch_id)
        previous_versions = materialize(
            versions.read(batch_id, keys_of=updates), "earlier-versions"
        )
        retractions = _metric_deltas(previous_versions, sign=-1)
        additions = _metric_deltas(
            versions.merge(previous_versions.unionByName(updates)), sign=1
        )
        self.figures.append(
            batch_id, self.figures.merge(retractions.unionByName(additions))
        )

    def read(self) -> DataFrame:
        churn_rate = F.try_divide("churned_customers", "total_subscribers")
        return (
            self.figures.read()
            .filter("customers > 0")
            .withColumn("churn_rate", churn_rate)
        )


def _metric_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return each valid customer's metric contributions per channel, multiplied by ``sign``."""
    customers = clean_customers(
        versions.filter("NOT is_deleted AND customerid IS NOT NULL")
    )
    return customer_milestones(customers, by=["channel"]).selectExpr(
        "channel",
        f"{sign} AS customers",
        f"{sign} * int(subscribed) AS total_subscribers",
        f"{sign} * int(cancelled) AS churned_customers",
    )
