"""Tables maintained incrementally from batches of events or updates, avoiding full reloads.

Each class keeps its tables under the ``store`` directory. A batch writes only its own changes,
and writes are idempotent: replaying an input, after a failure or by mistake, changes nothing.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.operators import activity, changes
from growth_metrics.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS_SCHEMA,
    DATE,
    EVENTS_SCHEMA,
    STRING,
    TIMESTAMP,
    USAGE_SCHEMA,
    conform_schema,
    build_schema,
)
from growth_metrics.sources.batch_table import INITIAL_BATCH_ID, BatchTable
from growth_metrics.sources.event_table import EventTable

CLEAN_EVENTS_SCHEMA = build_schema(
    EVENTS_SCHEMA,
    status=STRING,
    event_date=DATE,
    received_date=DATE,
    dq_negative_usage=BOOLEAN,
    dq_unknown_customer=BOOLEAN,
)
MERGED_EVENTS_SCHEMA = build_schema(
    event_id=BIGINT,
    customerid=BIGINT,
    action_type_id=BIGINT,
    usage_count=BIGINT,
    event_ts=TIMESTAMP,
    received_date=DATE,
)
USAGE_TOTALS_SCHEMA = build_schema(
    USAGE_SCHEMA, merged_events=BIGINT, last_event_ts=TIMESTAMP, is_new=BOOLEAN
)
CUSTOMER_VERSIONS_SCHEMA = build_schema(CUSTOMER_UPDATES_SCHEMA, row_count=BIGINT)
DAILY_SKETCHES_SCHEMA = build_schema(activity_date=DATE, users=BINARY)


class EventStore:
    """A cleaned table of ``accepted`` events and a ``quarantine`` table of invalid events."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.accepted = EventTable(
            spark, f"{store}/events", CLEAN_EVENTS_SCHEMA, "event_date"
        )
        self.quarantine = EventTable(
            spark, f"{store}/quarantine", CLEAN_EVENTS_SCHEMA, "received_date"
        )

    def ingest(self, events: DataFrame, customers_raw: DataFrame) -> None:
        """Append new events. Late-arriving events and events for unknown customers are accepted.

        Fails before writing anything if ``events`` is missing a column of the event schema.
        """
        dated_events = changes.with_event_dates(events)
        is_valid = changes.event_status() == changes.ACCEPTED

        def append_new_events(table: EventTable, df: DataFrame) -> None:
            flagged = changes.flag_unknown_customers(table.unseen(df), customers_raw)
            table.append(table.batches.next_batch_id(), changes.clean_events(flagged))

        run_concurrently(
            events.sparkSession,
            lambda: append_new_events(self.accepted, dated_events.filter(is_valid)),
            lambda: append_new_events(self.quarantine, dated_events.filter(~is_valid)),
        )

    def read(self) -> DataFrame:
        """Return all stored events. ``status`` is either ``accepted`` or the quarantine reason."""
        return self.accepted.read().unionByName(self.quarantine.read())


class UsageTotals:
    """Usage totals per customer and action, updated incrementally from events.

    It has the columns of ``usage_raw``, so the cleaning and KPI operators can read it directly.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.seen = EventTable(
            spark, f"{store}/merged_events", MERGED_EVENTS_SCHEMA, "received_date"
        )
        self.totals = BatchTable(
            spark, f"{store}/totals", USAGE_TOTALS_SCHEMA, changes.add_up_totals
        )

    def open(self, usage_raw: DataFrame) -> None:
        """Load a usage export as the initial snapshot, unless one already exists."""
        self.totals.append(
            INITIAL_BATCH_ID,
            changes.initial_usage_totals(conform_schema(usage_raw, USAGE_SCHEMA)),
        )

    def merge(self, events: DataFrame) -> None:
        """Add unprocessed events to the totals, upserting by customer and action."""
        self.seen.admit(
            self.seen.batches.next_batch_id(), changes.with_event_dates(events)
        )
        # Usually just this batch, but also recovers any that a failed run recorded but didn't apply.
        for batch_id in range(
            self.totals.next_batch_id(), self.seen.batches.next_batch_id()
        ):
            self.totals.append(
                batch_id, changes.event_totals(self.seen.read_batch(batch_id))
            )

    def read(self) -> DataFrame:
        """Return one row per customer and action. ``is_new`` marks keys not in the initial snapshot."""
        return self.totals.read()


class CustomerTable:
    """The customer table, maintained from updates and deletes that may arrive out of order."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        resolve = changes.resolve_customer_versions
        self.versions = BatchTable(
            spark,
            f"{store}/customers",
            CUSTOMER_VERSIONS_SCHEMA,
            resolve,
            key="customerid",
        )

    def open(self, customers_raw: DataFrame) -> None:
        """Load a customer export as the initial snapshot, unless one already exists."""
        initial_versions = changes.as_customer_versions(
            conform_schema(customers_raw, CUSTOMERS_SCHEMA)
        )
        self.versions.append(INITIAL_BATCH_ID, initial_versions)

    def upsert(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Apply a batch of updates. A stale update never overrides a newer update or a delete."""
        batch_id = self.versions.next_batch_id() if batch_id is None else batch_id
        latest_updates = changes.latest_updates(
            conform_schema(updates, CUSTOMER_UPDATES_SCHEMA)
        )
        self.versions.append(batch_id, latest_updates)

    def read(self) -> DataFrame:
        """Return the current customer rows with their ``update_id`` (null if never updated)."""
        return changes.current_customers(self.versions.read())


class ActivitySketches:
    """Daily HyperLogLog (HLL) sketches for estimating the active users of any period."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.days = BatchTable(
            spark,
            f"{store}/daily_sketches",
            DAILY_SKETCHES_SCHEMA,
            _merge_sketches_by_day,
        )

    def add(self, events: DataFrame) -> None:
        """Merge events, including late ones, into their day's sketch. Duplicates have no effect."""
        self.days.append(
            self.days.next_batch_id(), activity.daily_user_sketches(events)
        )

    def estimate(self) -> DataFrame:
        """Estimate weekly, monthly and quarterly active users without rescanning the events."""
        return activity.estimate_active_users(self.days.read())


def split_into_batches(
    df: DataFrame, num_batches: int, ts_col: str = "received_ts"
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal time ranges of ``ts_col``, keeping every row."""
    micros, ts = F.unix_micros(ts_col), F.col(ts_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return [df]
    interval = (max_micros - min_micros) // num_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + n * interval))
        for n in range(num_batches + 1)
    ]
    conditions = [(ts >= start) & (ts < end) for start, end in pairwise(bounds)]
    conditions[0] |= ts.isNull()
    return [df.filter(condition) for condition in conditions]


def _merge_sketches_by_day(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("activity_date").agg(
        F.hll_union_agg("users").alias("users")
    )
