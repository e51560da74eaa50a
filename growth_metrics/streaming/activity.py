"""Streaming jobs that derive daily active users and inactivity alerts from usage events."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.definitions import SNAPSHOT_DATE
from growth_metrics.functions.dates import SECONDS_PER_HOUR, more_than_hours_apart
from growth_metrics.operators.activity import active_events
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.schemas import BIGINT, DATE, EVENTS_SCHEMA, TIMESTAMP, build_schema
from growth_metrics.sources.batch_table import BatchTable, sum_by_key, upsert_by_key
from growth_metrics.sources.event_table import EventTable
from growth_metrics.sources.scratch import materialize
from growth_metrics.streaming.job import StreamingJob

LATE_AFTER_HOURS = 7 * 24
INACTIVE_AFTER_HOURS = 30 * 24
SNAPSHOT_TIME = datetime.combine(SNAPSHOT_DATE, time.min, UTC)

DATED_EVENTS_SCHEMA = build_schema(EVENTS_SCHEMA, activity_date=DATE)
COUNTED_EVENTS_SCHEMA = build_schema(
    event_id=BIGINT, customerid=BIGINT, usage_count=BIGINT, activity_date=DATE
)
DAILY_METRICS_SCHEMA = build_schema(
    activity_date=DATE, active_users=BIGINT, total_usage=BIGINT, late_events=BIGINT
)
ACTIVITY_SESSIONS_SCHEMA = build_schema(
    customerid=BIGINT,
    first_active_ts=TIMESTAMP,
    last_active_ts=TIMESTAMP,
    resumed_ts=TIMESTAMP,
)


class DailyActiveUsers(StreamingJob):
    """Maintains exact active users and usage per UTC day, routing late events to ``late``.

    Lateness is the delay between an event's own event time and receive time. A watermark would
    measure it against other events, so a replay in a different order would change the metrics.
    """

    def __init__(
        self, spark: SparkSession, store: str, late_after_hours: int = LATE_AFTER_HOURS
    ) -> None:
        super().__init__(store)
        self.late_after_hours = late_after_hours
        self.timely = EventTable(
            spark, f"{store}/timely_events", COUNTED_EVENTS_SCHEMA, "activity_date"
        )
        self.late = EventTable(
            spark, f"{store}/late_events", DATED_EVENTS_SCHEMA, "activity_date"
        )
        sum_by_day = sum_by_key(DAILY_METRICS_SCHEMA, "activity_date")
        self.days = BatchTable(spark, f"{store}/days", DAILY_METRICS_SCHEMA, sum_by_day)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return active_events(stream).select(DATED_EVENTS_SCHEMA.names)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_late = more_than_hours_apart(
            "event_ts", "received_ts", self.late_after_hours
        )
        on_time_events, late_events = run_concurrently(
            batch.sparkSession,
            lambda: self.timely.admit(batch_id, batch.filter(~is_late)),
            lambda: self.late.admit(batch_id, batch.filter(is_late)),
        )
        join_keys = ["activity_date", "customerid"]
        existing_user_days = self.timely.stored_keys(
            on_time_events, join_keys, before=batch_id
        ).distinct()
        new_user_days = (
            on_time_events.select(join_keys)
            .distinct()
            .join(existing_user_days, join_keys, "left_anti")
        )
        deltas = [
            new_user_days.withColumn("active_users", F.lit(1)),
            on_time_events.withColumnRenamed("usage_count", "total_usage"),
            late_events.withColumn("late_events", F.lit(1)),
        ]
        self.days.append(batch_id, self.days.merge(union_by_name(deltas)))

    def read(self) -> DataFrame:
        return self.days.read()


class InactivityAlerts(StreamingJob):
    """Maintains an alert for every customer inactivity gap longer than ``quiet_after_hours``.

    The table stores sessions: periods of activity without such a gap, each with the start time of
    the next. A customer has at most one session per threshold interval, regardless of event
    volume. A late event that extends or merges sessions updates or retracts the affected alert.
    Events at or after ``cutoff`` are ignored, and ongoing inactivity is measured up to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        cutoff: datetime | None = SNAPSHOT_TIME,
        quiet_after_hours: int = INACTIVE_AFTER_HOURS,
    ) -> None:
        """Initialize the job. With ``cutoff=None``, inactivity is measured up to query time."""
        super().__init__(store)
        self.cutoff = cutoff
        self.quiet_after_hours = quiet_after_hours
        upsert_by_customer = upsert_by_key("customerid")
        self.spells = BatchTable(
            spark,
            f"{store}/alerts",
            ACTIVITY_SESSIONS_SCHEMA,
            upsert_by_customer,
            key="customerid",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_times = active_events(stream).select("customerid", "event_ts")
        return (
            event_times.filter(F.col("event_ts") < self.cutoff)
            if self.cutoff
            else event_times
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # No gap within a bucket can exceed the threshold, so its min and max timestamps suffice.
        time_bucket = F.floor(
            F.unix_seconds("event_ts") / (self.quiet_after_hours * SECONDS_PER_HOUR)
        )
        intervals = batch.groupBy("customerid", time_bucket.alias("slot")).agg(
            F.min("event_ts").alias("first_active_ts"),
            F.max("event_ts").alias("last_active_ts"),
        )
        intervals = materialize(intervals.drop("slot"), "activity-stretches")
        existing_sessions = self.spells.read(batch_id, keys_of=intervals).drop(
            "resumed_ts"
        )
        self.spells.append(
            batch_id, self._join_up(intervals.unionByName(existing_sessions))
        )

    def read(self) -> DataFrame:
        as_of_ts = F.lit(self.cutoff) if self.cutoff else F.current_timestamp()
        inactive_until = F.coalesce("resumed_ts", as_of_ts)
        is_alert = more_than_hours_apart(
            "last_active_ts", inactive_until, self.quiet_after_hours
        )
        return self.spells.read().filter(is_alert).drop("first_active_ts")

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Sessionize intervals, merging those that overlap or are within the inactivity threshold."""
        customer_window = Window.partitionBy("customerid").orderBy("first_active_ts")
        active_until = F.max("last_active_ts").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = more_than_hours_apart(
            active_until, "first_active_ts", self.quiet_after_hours
        )
        return (
            intervals.withColumn("after_silence", is_new_session)
            .withColumn("spell", F.count_if("after_silence").over(customer_window))
            .groupBy("customerid", "spell")
            .agg(
                F.min("first_active_ts").alias("first_active_ts"),
                F.max("last_active_ts").alias("last_active_ts"),
            )
            .withColumn("resumed_ts", F.lead("first_active_ts").over(customer_window))
        )
