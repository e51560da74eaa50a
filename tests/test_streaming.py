"""Test that streaming results are independent of arrival order, micro-batching and restarts."""

import os
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from growth_metrics.plans.incremental import CustomerTable, UsageTotals
from growth_metrics.queries import incremental, streams
from growth_metrics.schemas import MissingColumnError
from growth_metrics.sources.batch_table import BatchTable
from growth_metrics.sources.event_table import EventTable
from growth_metrics.sources.tables import stream_table
from growth_metrics.streaming.activity import DailyActiveUsers, InactivityAlerts
from growth_metrics.streaming.adoption import LiveNorthStar
from growth_metrics.streaming.churn import LiveChurn
from growth_metrics.streaming.launch import STREAMS, run_live_views
from growth_metrics.streaming.validation import DeliveryValidation
from tests.support import (
    LandingZone,
    make_arrow_table,
    assert_rows,
    customer,
    day,
    make_event,
    parse_utc_timestamp,
    collect_single_row,
    run_sql,
    stopping_before_write_to,
)


def crash_before_commit(job, stream):
    """Simulate a crash after a micro-batch writes all its tables but before Spark commits it."""
    original_apply_batch = job.apply_batch

    def apply_batch_then_fail(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        raise ConnectionError("stopped on purpose")

    job.apply_batch = apply_batch_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream)


def enable_eager_compaction(component):
    """Lower the compaction interval of a job's tables so a few test batches trigger it."""
    for child in vars(component).values():
        if isinstance(child, BatchTable):
            child.compact_every = 2
        elif isinstance(child, CustomerTable | UsageTotals | EventTable):
            enable_eager_compaction(child)


def snapshot_alerts(spark, data_dir, store):
    return InactivityAlerts(spark, store), stream_table(spark, data_dir, "usage_events")


@pytest.mark.parametrize(
    ("wire", "last_table", "statement"),
    [
        (STREAMS["usage-totals"], "totals", streams.STREAM_USAGE_TOTALS_SQL),
        (STREAMS["daily-active-users"], "days", streams.STREAM_DAILY_ACTIVE_USERS_SQL),
        (STREAMS["core-adoption"], "adoption", streams.STREAM_CORE_ADOPTION_SQL),
        (STREAMS["north-star"], "figures", streams.STREAM_NORTH_STAR_BY_CHANNEL_SQL),
        (
            STREAMS["delivery-validation"],
            "outcomes",
            streams.STREAM_VALIDATION_ALERTS_SQL,
        ),
        (STREAMS["churn"], "figures", streams.STREAM_CHURN_KPIS_SQL),
        (snapshot_alerts, "alerts", streams.STREAM_INACTIVITY_ALERTS_SQL),
    ],
    ids=["totals", "daily", "adoption", "north-star", "validation", "churn", "alerts"],
)
def test_stream_matches_sql_despite_out_of_order_input_compaction_and_crashes(
    spark, tmp_path, odd, odd_dir, wire, last_table, statement
):
    source = "customer_updates" if wire is STREAMS["churn"] else "usage_events"
    landing = LandingZone(spark, tmp_path, source)
    land_raw_tables(landing, odd)
    rows = random.Random(2).sample(odd[source], len(odd[source]))

    def restart():
        job, stream = wire(spark, str(landing.data_dir), str(tmp_path / "store"))
        enable_eager_compaction(job)
        return job, stream

    landing.deliver(rows[0::3])
    crash_before_commit(*restart())

    landing.deliver(rows[1::3])
    job, stream = restart()
    job.catch_up(stream)

    landing.deliver(rows[2::3])
    job, stream = restart()
    with stopping_before_write_to(last_table):
        job.catch_up(stream)

    job, stream = restart()
    assert_rows(job.catch_up(stream), run_sql(statement, odd_dir))


def test_new_files_are_ingested_exactly_once(spark, tmp_path, odd, odd_dir):
    file_contents = {}
    for file_name, _, line in odd["usage_csv_lines"]:
        file_contents[file_name] = file_contents.get(file_name, "") + line + "\n"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_and_restart(file_names):
        for name in file_names:
            (landing_dir / name).write_text(file_contents[name], encoding="utf-8")
        return STREAMS["usage-files"](spark, str(landing_dir), str(tmp_path / "store"))

    crash_before_commit(*land_and_restart(list(file_contents)[1::2]))
    job, stream = land_and_restart(list(file_contents)[0::2])
    assert_rows(job.catch_up(stream), run_sql(streams.STREAM_USAGE_FILES_SQL, odd_dir))
    assert job.rows.batch_ids() == [0, 1]
    assert job.files.read().count() == len(file_contents)
    assert job.files.read().filter("refusal IS NOT NULL").count() == 8


def test_late_events_update_then_retract_inactivity_alert(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    job = InactivityAlerts(
        spark, tmp_path / "store", cutoff=parse_utc_timestamp("2025-03-20")
    )

    def process_events(*timestamps):
        landing.deliver(
            [make_event(n, 7, event_ts) for n, event_ts in enumerate(timestamps)]
        )
        return job.catch_up(landing.stream())

    start = parse_utc_timestamp("2025-01-01")
    end = parse_utc_timestamp("2025-03-15")
    assert_rows(process_events("2025-01-01"), [(7, start, None)])
    assert_rows(
        process_events("2025-03-15", "2025-01-31"),
        [(7, parse_utc_timestamp("2025-01-31"), end)],
    )
    assert_rows(process_events("2025-02-20"), [])


def test_daily_validation_notifies_once_and_retracts_on_recovery(
    spark, tmp_path, customers_raw
):
    landing = LandingZone(spark, tmp_path)
    job = DeliveryValidation(spark, tmp_path / "store", customers_raw)
    landing.deliver(
        [make_event(0, 1, "2025-01-01", count=None), make_event(1, None, "2025-01-02")]
    )
    job.catch_up(landing.stream())
    assert job.notifications().count() == 2

    valid_events = [make_event(n, 1, "2025-01-01") for n in range(2, 101)]
    landing.deliver([*valid_events, make_event(101, None, "2025-01-02")])
    job.catch_up(landing.stream())
    assert_rows(job.notifications().select("received_date"), [(day("2025-01-02"),)])
    assert_rows(job.notices.read_batch(1).drop("message"), [(day("2025-01-01"), True)])


def test_backlog_is_split_into_batches_and_late_events_are_quarantined(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    late_event = make_event(2, 8, "2025-01-01", received="2025-01-08T00:00:00.000001")
    landing.deliver(
        [make_event(1, 7, "2025-01-01", count=5, received="2025-01-08"), late_event]
    )
    landing.deliver([late_event])
    job = DailyActiveUsers(spark, tmp_path / "store")
    assert_rows(
        job.catch_up(landing.stream(bytes_per_batch=1)), [(day("2025-01-01"), 1, 5, 1)]
    )
    assert job.days.batch_ids() == [0, 1]
    assert_rows(job.late.read().drop("activity_date"), [late_event])

    os.utime(landing.deliver([make_event(3, 9, "2025-01-01")]), (0, 0))
    assert_rows(job.catch_up(landing.stream()), [(day("2025-01-01"), 2, 6, 1)])


def test_missing_column_prevents_stream_start(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    events = make_arrow_table("usage_events", [make_event(1, 7, "2025-01-01")])
    pq.write_table(events.drop_columns("usage_count"), landing.files / "narrow.parquet")
    with pytest.raises(MissingColumnError, match="usage_count"):
        landing.stream()


def land_file_with_missing_column(landing, name):
    events = make_arrow_table("usage_events", [make_event(2, 7, "2025-01-01", count=7)])
    pq.write_table(
        events.drop_columns("usage_count"), landing.files / f"{name}.parquet"
    )


def land_raw_tables(landing, tables):
    for name in ("customers_raw", "usage_raw"):
        pq.write_table(
            make_arrow_table(name, tables[name]), landing.data_dir / f"{name}.parquet"
        )


@pytest.mark.parametrize("narrow_name", ["a-first", "z-last"])
@pytest.mark.parametrize(
    "query", [incremental.ingest_usage_events, incremental.merge_usage_totals]
)
def test_missing_column_in_one_file_fails_batch_job(
    spark, tmp_path, odd, query, narrow_name
):
    landing = LandingZone(spark, tmp_path)
    land_raw_tables(landing, odd)
    landing.deliver([make_event(1, 7, "2025-01-01", count=None)])
    land_file_with_missing_column(landing, narrow_name)
    with pytest.raises(MissingColumnError, match="usage_count"):
        query(spark, str(landing.data_dir))


@pytest.mark.parametrize("name", sorted(STREAMS.keys() - {"usage-files", "churn"}))
def test_missing_column_in_new_file_fails_stream_before_writing(
    spark, tmp_path, odd, name
):
    landing = LandingZone(spark, tmp_path)
    store_dir = tmp_path / "store"
    land_raw_tables(landing, odd)
    landing.deliver([make_event(1, 7, "2025-01-01", count=None)])
    job, stream = STREAMS[name](spark, str(landing.data_dir), str(store_dir))
    land_file_with_missing_column(landing, "narrow")
    with pytest.raises(
        StreamingQueryException, match=r"narrow.parquet lacks .* usage_count"
    ):
        job.catch_up(stream)
    assert not list(store_dir.glob("*/batch_id=0/*/_SUCCESS"))


def test_live_views_reflect_each_merged_batch_in_another_session(
    spark, tmp_path, odd, odd_dir
):
    events_landing = LandingZone(spark, tmp_path)
    updates_landing = LandingZone(spark, tmp_path, "customer_updates")
    land_raw_tables(events_landing, odd)
    other_session = spark.newSession()

    def refresh_and_count_active_users():
        run_live_views(
            spark, str(events_landing.data_dir), str(tmp_path / "store"), "live"
        )
        return collect_single_row(
            other_session.sql("SELECT * FROM live.kpi_engagement_summary")
        )["active_users"]

    events_landing.deliver([make_event(10_000, 5000, "2026-04-12")])
    count_before_insert = refresh_and_count_active_users()
    updates_landing.deliver(
        [(10_000, parse_utc_timestamp("2026-04-13"), False, *customer(5000))]
    )
    assert refresh_and_count_active_users() == count_before_insert + 1

    events_landing.deliver(odd["usage_events"])
    updates_landing.deliver(odd["customer_updates"])
    with stopping_before_write_to("totals"):
        refresh_and_count_active_users()
    refresh_and_count_active_users()
    for table, reference_sql in [
        ("customers_raw", incremental.UPSERT_CUSTOMERS_SQL),
        ("usage_raw", incremental.MERGE_USAGE_TOTALS_SQL),
    ]:
        result_df = other_session.sql(
            f"SELECT * FROM live.{table} WHERE NOT customerid <=> 5000"
        )
        assert_rows(result_df, run_sql(reference_sql, odd_dir))


def test_running_stream_ingests_new_files_and_measures_inactivity_to_current_time(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    job, stream = STREAMS["inactivity-alerts"](
        spark, str(landing.data_dir), tmp_path / "store"
    )
    query = job.start(stream, every="1 second")
    try:
        today = str(datetime.now(UTC).date())
        landing.deliver([make_event(1, 7, "2020-01-01"), make_event(2, 8, today)])
        # Wait twice: the first call may return based on a file listing taken before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [(7, parse_utc_timestamp("2020-01-01"), None)])


@pytest.mark.parametrize("job", [LiveChurn, LiveNorthStar])
def test_job_fails_to_start_without_required_snapshot(spark, tmp_path, job):
    with pytest.raises(RuntimeError, match="open"):
        job(spark, tmp_path / "store").start(LandingZone(spark, tmp_path).stream())
