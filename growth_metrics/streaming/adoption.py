"""Streaming jobs that track core action adoption from usage events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.definitions import CORE_ACTIONS
from growth_metrics.functions.measures import total
from growth_metrics.operators.cleaning import clean_customers, clean_usage
from growth_metrics.operators.kpis import north_star_subscriber_detail
from growth_metrics.operators.onboarding import first_core_uses
from growth_metrics.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, build_schema
from growth_metrics.sources.batch_table import (
    INITIAL_BATCH_ID,
    BatchTable,
    sum_by_key,
    upsert_by_key,
)
from growth_metrics.sources.scratch import materialize
from growth_metrics.streaming.job import StreamingJob

CHANNEL_METRICS_SCHEMA = build_schema(
    channel=STRING, subscriber_rows=BIGINT, snapshot_adopters=BIGINT, adopters=BIGINT
)


class CoreAdoption(StreamingJob):
    """Tracks each customer's first use of each core action, and when they had used them all.

    This is a stateful streaming aggregation with one timestamp per customer and core action. It
    emits only the customers in each batch, and an out-of-order earlier event corrects their row.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        core_actions: Sequence[int] = CORE_ACTIONS,
    ) -> None:
        super().__init__(store)
        self.core_actions = core_actions
        first_use_fields = {
            f"first_action_{action}_ts": TIMESTAMP for action in core_actions
        }
        schema = build_schema(
            customerid=BIGINT, **first_use_fields, both_core_ts=TIMESTAMP
        )
        upsert_by_customer = upsert_by_key("customerid")
        self.adoption = BatchTable(
            spark, f"{store}/adoption", schema, upsert_by_customer
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return first_core_uses(stream, self.core_actions)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.adoption.has_batch(batch_id):
            # Force evaluation on replay: Spark commits a batch's state only as its rows are computed.
            batch.write.format("noop").mode("append").save()
        else:
            self.adoption.append(batch_id, batch)

    def read(self) -> DataFrame:
        return self.adoption.read()


class LiveNorthStar(StreamingJob):
    """Maintains the North Star metric per channel by applying streamed usage to an initial snapshot.

    ``progress`` holds the core actions that each subscriber has adopted so far. A batch updates
    only the subscribers it contains, and adds those who reach full adoption to ``figures``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        core_actions: Sequence[int] = CORE_ACTIONS,
    ) -> None:
        super().__init__(store)
        self.flags = {f"adopted_action_{action}": action for action in core_actions}
        schema = build_schema(
            customerid=BIGINT,
            channel=STRING,
            **dict.fromkeys([*self.flags, "north_star_both_core"], BOOLEAN),
            row_count=BIGINT,
        )
        upsert_by_customer = upsert_by_key("customerid")
        sum_by_channel = sum_by_key(CHANNEL_METRICS_SCHEMA, "channel")
        self.progress = BatchTable(
            spark, f"{store}/progress", schema, upsert_by_customer, "customerid"
        )
        self.figures = BatchTable(
            spark, f"{store}/figures", CHANNEL_METRICS_SCHEMA, sum_by_channel
        )

    def open(self, customers_raw: DataFrame, usage_raw: DataFrame) -> None:
        """Write the initial snapshot. This is a no-op on restart."""
        cleaned = clean_customers(customers_raw), clean_usage(usage_raw)
        detail = north_star_subscriber_detail(
            *cleaned, list(self.flags.values()), folded=True
        )
        self.progress.append(INITIAL_BATCH_ID, detail)

        adopters = total("row_count", "north_star_both_core")
        initial_metrics = (
            self.progress.read_batch(INITIAL_BATCH_ID)
            .groupBy("channel")
            .agg(
                total("row_count").alias("subscriber_rows"),
                adopters.alias("snapshot_adopters"),
                adopters.alias("adopters"),
            )
        )
        self.figures.append(INITIAL_BATCH_ID, initial_metrics)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.figures.has_batch(INITIAL_BATCH_ID):
            raise RuntimeError(
                "Call open() with the snapshot before starting the stream"
            )
        is_core = F.col("action_type_id").isin(list(self.flags.values()))
        core_events = stream.filter(
            "usage_count > 0 AND customerid IS NOT NULL"
        ).filter(is_core)
        return core_events.select("customerid", "action_type_id")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        usage_flags = batch.groupBy("customerid").agg(
            *(
                F.bool_or(F.col("action_type_id") == action).alias(f"now_{flag}")
                for flag, action in self.flags.items()
            )
        )
        usage_flags = materialize(usage_flags, "core-uses")
        updated_progress = (
            self.progress.read(batch_id, keys_of=usage_flags)
            .join(usage_flags, "customerid")
            .filter(" OR ".join(f"(now_{flag} AND NOT {flag})" for flag in self.flags))
            .withColumns(
                {flag: F.col(flag) | F.col(f"now_{flag}") for flag in self.flags}
            )
            .withColumn("north_star_both_core", F.expr(" AND ".join(self.flags)))
        )
        self.progress.append(batch_id, updated_progress)

        new_adopters = self.progress.read_batch(batch_id).filter("north_star_both_core")
        deltas = new_adopters.selectExpr(
            "channel",
            "row_count AS adopters",
            "0 AS subscriber_rows",
            "0 AS snapshot_adopters",
        )
        self.figures.append(batch_id, self.figures.merge(deltas))

    def read(self) -> DataFrame:
        north_star = F.try_divide("adopters", "subscriber_rows")
        return self.figures.read().withColumn("north_star", north_star)
