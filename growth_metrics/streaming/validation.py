"""Streaming job that validates each day's delivered events and records failure notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.functions.measures import FAIL, status
from growth_metrics.operators.changes import with_event_dates
from growth_metrics.operators.joins import known_ids
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.operators.validation import DEFAULT_TOLERANCES, Tolerances
from growth_metrics.schemas import BIGINT, BOOLEAN, DATE, STRING, build_schema
from growth_metrics.sources.batch_table import (
    INITIAL_BATCH_ID,
    BatchTable,
    sum_by_key,
    upsert_by_key,
)
from growth_metrics.sources.event_table import EventTable
from growth_metrics.sources.scratch import materialize, scratch_path
from growth_metrics.streaming.job import StreamingJob

CHECKED_COLUMNS = ("customerid", "action_type_id", "usage_count")

EVENT_IDS_SCHEMA = build_schema(event_id=BIGINT, received_date=DATE)
KNOWN_IDS_SCHEMA = build_schema(customerid=BIGINT, known=BOOLEAN)
COUNTS_SCHEMA = build_schema(
    received_date=DATE,
    total_rows=BIGINT,
    repeated_rows=BIGINT,
    null_customerid=BIGINT,
    null_action_type_id=BIGINT,
    null_usage_count=BIGINT,
    unmatched_rows=BIGINT,
)
OUTCOMES_SCHEMA = build_schema(COUNTS_SCHEMA, status=STRING)
NOTIFICATIONS_SCHEMA = build_schema(
    received_date=DATE, message=STRING, is_withdrawn=BOOLEAN
)


class DeliveryValidation(StreamingJob):
    """Tracks null, duplicate and unmatched row counts and a status for each UTC received date.

    A notification is recorded when a date's status changes to FAIL, not on every batch. If later
    rows bring its error rates back within tolerance, the notification is withdrawn.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        customers_raw: DataFrame,
        tolerances: Tolerances = DEFAULT_TOLERANCES,
    ) -> None:
        super().__init__(store)
        self.customers_raw = customers_raw
        self.tolerances = tolerances
        upsert_by_date = upsert_by_key("received_date")
        self.seen = EventTable(
            spark, f"{store}/event_ids", EVENT_IDS_SCHEMA, "received_date"
        )
        self.outcomes = BatchTable(
            spark, f"{store}/outcomes", OUTCOMES_SCHEMA, upsert_by_date, "received_date"
        )
        self.notices = BatchTable(
            spark, f"{store}/notifications", NOTIFICATIONS_SCHEMA, upsert_by_date
        )
        self.known = BatchTable(
            spark, scratch_path(spark, "ids"), KNOWN_IDS_SCHEMA, key="customerid"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.known.append(INITIAL_BATCH_ID, known_ids(self.customers_raw))
        return with_event_dates(stream).select(
            *EVENT_IDS_SCHEMA.names, *CHECKED_COLUMNS
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self.seen.admit(batch_id, batch.select(EVENT_IDS_SCHEMA.names))
        batch_counts = self._count(batch)
        previous = self.outcomes.read(batch_id, keys_of=batch_counts)
        corrections = new_events.withColumn("repeated_rows", F.lit(-1))
        counts = sum_by_key(COUNTS_SCHEMA, "received_date")(
            union_by_name([previous, batch_counts, corrections])
        )
        self.outcomes.append(batch_id, self._judge(counts))

        is_failing = F.col("status") == FAIL
        previous_status = previous.select(
            "received_date", is_failing.alias("failed_before")
        )
        status_changes = (
            self.outcomes.read_batch(batch_id)
            .join(previous_status, "received_date", "left")
            .filter(is_failing != F.coalesce("failed_before", F.lit(False)))
        )
        date_str = F.col("received_date").cast("string")
        message = F.format_string(
            "The events received on %s failed validation", date_str
        )
        notifications = status_changes.withColumns(
            {"message": message, "is_withdrawn": ~is_failing}
        )
        self.notices.append(batch_id, notifications)

    def read(self) -> DataFrame:
        return self.outcomes.read()

    def notifications(self) -> DataFrame:
        """Return exactly one notification for each date that currently fails validation."""
        return self.notices.read().filter("NOT is_withdrawn").drop("is_withdrawn")

    def _count(self, batch: DataFrame) -> DataFrame:
        """Compute a batch's validation counts per received date.

        Every row is counted as a duplicate here; ``apply_batch`` subtracts first occurrences.
        """
        row_count = F.count("*")
        is_unmatched = F.isnotnull("customerid") & F.isnull("known")
        counts = batch.groupBy("received_date", "customerid").agg(
            row_count.alias("total_rows"),
            row_count.alias("repeated_rows"),
            *(
                (row_count - F.count(name)).alias(f"null_{name}")
                for name in CHECKED_COLUMNS
            ),
        )
        counts = materialize(counts, "counts-by-id")
        joined = counts.join(self.known.read(keys_of=counts), "customerid", "left")
        joined = joined.withColumn(
            "unmatched_rows", F.when(is_unmatched, F.col("total_rows"))
        )
        return materialize(
            sum_by_key(COUNTS_SCHEMA, "received_date")(joined), "counts-by-day"
        )

    def _judge(self, daily_counts: DataFrame) -> DataFrame:
        total_rows = F.col("total_rows")
        null_share = F.greatest("null_action_type_id", "null_usage_count") / total_rows
        passed = (
            (F.col("null_customerid") == 0)
            & (null_share <= self.tolerances.null_share)
            & (
                F.col("unmatched_rows") / total_rows
                <= self.tolerances.unmatched_key_share
            )
        )
        return daily_counts.withColumn("status", status(passed))
