"""Apply changes to the raw tables: merge events into usage totals, and upsert or delete customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.functions.dates import to_utc_date
from growth_metrics.functions.measures import clamp_non_negative
from growth_metrics.operators.copies import collapse_duplicates, expand_duplicates
from growth_metrics.operators.joins import known_ids, look_up
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.schemas import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS_SCHEMA,
    EVENTS_SCHEMA,
    conform_schema,
)

ACCEPTED = "accepted"

# An event can't be attributed without these. The first one missing is the quarantine reason.
REQUIRED_EVENT_COLUMNS = ("customerid", "action_type_id", "event_ts")

USAGE_KEY = ("customerid", "action_type_id")


def event_status() -> Column:
    """Return ``accepted``, or ``missing_<column>`` for the first required column that is null."""
    reasons = [
        F.when(F.isnull(name), f"missing_{name}") for name in REQUIRED_EVENT_COLUMNS
    ]
    return F.coalesce(*reasons, F.lit(ACCEPTED))


def with_event_dates(events: DataFrame) -> DataFrame:
    """Conform events to their canonical schema and add the UTC event and received dates."""
    date_cols = {
        "event_date": to_utc_date("event_ts"),
        "received_date": to_utc_date("received_ts"),
    }
    return conform_schema(events, EVENTS_SCHEMA).withColumns(date_cols)


def clean_events(events: DataFrame) -> DataFrame:
    """Add each event's ``status``, then flag negative usage counts and clamp them to 0."""
    return events.withColumns(
        {
            "status": event_status(),
            "usage_count": clamp_non_negative("usage_count"),
            "dq_negative_usage": F.col("usage_count") < 0,
        }
    )


def flag_unknown_customers(df: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Add ``dq_unknown_customer``, true if the customer id is null or not in ``customers_raw``."""
    joined = look_up(
        df.filter("customerid IS NOT NULL"), known_ids(customers_raw), "customerid"
    )
    combined = union_by_name([joined, df.filter("customerid IS NULL")])
    return combined.withColumn("dq_unknown_customer", F.isnull("known")).drop("known")


def initial_usage_totals(usage_raw: DataFrame) -> DataFrame:
    """Initialise the running totals from the usage export, before any events are merged."""
    entries = usage_raw.dropna(subset=USAGE_KEY).withColumns(
        {
            "total_usage": clamp_non_negative("total_usage"),
            "merged_events": F.lit(0),
            "last_event_ts": F.lit(None).cast("timestamp"),
            "is_new": F.lit(False),
        }
    )
    return add_up_totals(entries)


def event_totals(distinct_events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into increments to the running totals."""
    entries = distinct_events.dropna(subset=USAGE_KEY).withColumns(
        {
            "total_usage": clamp_non_negative("usage_count"),
            "merged_events": F.lit(1),
            "last_event_ts": F.col("event_ts"),
            "is_new": F.lit(True),
        }
    )
    return add_up_totals(entries)


def add_up_totals(entries: DataFrame) -> DataFrame:
    """Merge running totals per customer and action. The merge is associative and commutative."""
    return entries.groupBy(*USAGE_KEY).agg(
        F.sum("total_usage").alias("total_usage"),
        F.sum("merged_events").alias("merged_events"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.bool_and("is_new").alias("is_new"),
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each customer's latest update, including deletes. Ties go to the highest update id."""
    value_cols = [
        name for name in CUSTOMER_UPDATES_SCHEMA.names if name != "customerid"
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct("updated_ts", "update_id"))
    return (
        updates.filter("customerid IS NOT NULL")
        .groupBy("customerid")
        .agg(latest.alias("winner"))
        .select("customerid", "winner.*", F.lit(1).alias("row_count"))
    )


def as_customer_versions(customers_raw: DataFrame) -> DataFrame:
    """Collapse duplicates and add the update columns. A null ``update_id`` marks an original row."""
    return collapse_duplicates(customers_raw).withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "updated_ts": F.lit(None).cast("timestamp"),
            "is_deleted": F.lit(False),
        }
    )


def resolve_customer_versions(versions: DataFrame) -> DataFrame:
    """Keep each updated customer's latest version, and the original rows of all other customers.

    Deletes are kept as tombstones, so that a late-arriving older update can't undo them.
    """
    latest = latest_updates(versions.filter("update_id IS NOT NULL"))
    unchanged = look_up(
        versions.filter("update_id IS NULL"), latest, "customerid", "left_anti"
    )
    return unchanged.select(*latest.columns).unionByName(latest)


def current_customers(resolved: DataFrame) -> DataFrame:
    """Return the non-deleted customer rows, each with the ``update_id`` that wrote it."""
    return expand_duplicates(resolved.filter("NOT is_deleted")).select(
        *CUSTOMERS_SCHEMA.names, "update_id"
    )
