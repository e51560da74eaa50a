"""Row I/O, shuffle and memory checks for end-to-end jobs, based on Spark's event log."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pytest

from growth_metrics.plans.refresh import load_usage
from growth_metrics.queries import all_queries
from growth_metrics.sources.csv_exports import read_usage_by_header
from growth_metrics.streaming.launch import STREAMS
from tests.support import (
    LandingZone,
    customer,
    day,
    make_event,
    collect_rows,
    sample_data_dir,
    write_csv,
    write_tables,
)


@dataclass
class ExecutionMetrics:
    """Row counts across all tasks, rows scanned per table, and peak task memory in bytes."""

    read: int = 0
    written: int = 0
    shuffled: int = 0
    task_memory: int = 0
    scanned: Counter = field(default_factory=Counter)


def find_scans(plan):
    if table_match := re.search(
        r"/(\w+)\.parquet", plan["metadata"].get("Location", "")
    ):
        row_metrics = (
            m for m in plan["metrics"] if m["name"] == "number of output rows"
        )
        yield from ((metric["accumulatorId"], table_match[1]) for metric in row_metrics)
    for child in plan["children"]:
        yield from find_scans(child)


@pytest.fixture
def measuring(spark, tmp_path_factory, with_settings):
    """Return a context manager that yields ExecutionMetrics for its block, populated on exit."""

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = ExecutionMetrics()
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = context.getConf()
        for feature in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{feature}", "false")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            with with_settings({"spark.sql.maxMetadataStringLength": "1000"}):
                yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()

        table_by_accumulator = {}
        for event in map(json.loads, (log_dir / "log").read_bytes().splitlines()):
            if "sparkPlanInfo" in event:
                table_by_accumulator.update(find_scans(event["sparkPlanInfo"]))
            if task_metrics := event.get("Task Metrics"):
                metrics.read += task_metrics["Input Metrics"]["Records Read"]
                metrics.written += task_metrics["Output Metrics"]["Records Written"]
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.task_memory = max(
                    metrics.task_memory, task_metrics["Peak Execution Memory"]
                )
                for update in event["Task Info"]["Accumulables"]:
                    if update["ID"] in table_by_accumulator:
                        metrics.scanned[table_by_accumulator[update["ID"]]] += int(
                            update["Update"]
                        )

    return capture_metrics


@pytest.mark.parametrize(
    "name", ["check_rate_ranges", "validation_report", "refresh_run_log"]
)
def test_validation_scans_usage_once_and_customers_twice(
    spark, measuring, odd, odd_dir, name
):
    with measuring() as metrics:
        all_queries()[name](spark, odd_dir).collect()
    scan_counts = {
        table: rows / len(odd[table]) for table, rows in metrics.scanned.items()
    }
    assert scan_counts == {"usage_raw": 1, "customers_raw": 2}


def test_load_usage_writes_rows_once_without_shuffling_them(spark, measuring, tmp_path):
    write_csv(tmp_path / "sound.csv", "header", [(n, 1, 1) for n in range(5000)])
    write_csv(tmp_path / "torn.csv", "header", [(1, 1)])
    with measuring() as metrics:
        load_usage(spark, str(tmp_path), "measured")
    assert (
        5000 <= metrics.written < 5020
        and metrics.read < 10_020
        and metrics.shuffled < 20
    )


def test_read_usage_by_header_memory_does_not_grow_with_file_size(
    spark, measuring, tmp_path
):
    def measure_peak_memory(row_count):
        input_dir = tmp_path / str(row_count)
        header = "customerid,action_type_id,total_usage"
        write_csv(input_dir / f"{'usage' * 40}.csv", header, [(1, 1, 1)] * row_count)
        with measuring() as metrics:
            export = read_usage_by_header(spark, str(input_dir))
        assert export.files.first().loaded_rows == row_count
        return metrics.task_memory

    assert measure_peak_memory(300_000) < 1.1 * measure_peak_memory(100)


def test_live_views_share_scans_of_stored_usage(spark, measuring, tmp_path):
    tables = {
        "customers_raw": [customer(1, subscribed="2025-01-02")],
        "usage_raw": [(n, 1, 1) for n in range(5000)],
        "usage_events": [
            make_event(1, 1, "2025-01-03"),
            make_event(2, 1, "2025-01-04"),
        ],
    }
    with measuring() as metrics:
        all_queries()["live_kpi_views"](spark, write_tables(tmp_path, tables)).collect()
    # One scan to store usage, then one each for the KPIs, the core actions and the row count.
    assert metrics.read // 5000 == 4


def test_export_rows_are_shuffled_once(spark, measuring, tmp_path):
    run_dates = [day(f"2025-0{month}-01") for month in range(1, 6)]
    exports = {
        "customer_snapshots": [
            (run, *customer(n)) for run in run_dates for n in range(500)
        ],
        "usage_snapshots": [
            (run, n, 1, run.month) for run in run_dates for n in range(500)
        ],
    }
    with measuring() as metrics:
        all_queries()["export_changes"](
            spark, write_tables(tmp_path, exports)
        ).collect()
    # 5,000 input rows, at most one count for each of the 1,000 keys, and the report rows.
    assert 5000 <= metrics.shuffled < 6500


def test_rollup_shuffles_each_event_and_user_product_pair_once(
    spark, measuring, tmp_path
):
    events = [
        make_event(n, n % 100, "2025-01-01", product=n // 500) for n in range(5000)
    ]
    data_dir = write_tables(
        tmp_path, {"usage_events": events, "products": [(1, "Lite", "Solo", 1)]}
    )
    with measuring() as metrics:
        all_queries()["product_usage_rollup"](spark, data_dir).collect()
    # 5,000 events, 1,000 user-product pairs, one count per user, and the report rows.
    assert 5000 <= metrics.shuffled < 6500


def count_incremental_rows_read(measuring, job, stream, write_input) -> int:
    """Process the backlog, write new input, and count the rows read by the next micro-batch."""
    job.catch_up(stream)
    write_input()
    with measuring() as metrics:
        job.start(stream).awaitTermination()
    return metrics.read


@pytest.mark.parametrize("name", sorted(STREAMS.keys() - {"usage-files"}))
def test_single_row_batch_avoids_full_state_scan(spark, measuring, tmp_path, name):
    source = "customer_updates" if name == "churn" else "usage_events"
    landing = LandingZone(spark, tmp_path, source)
    sample_dir = Path(sample_data_dir("sf0.1"))
    for table in ("customers_raw.parquet", "usage_raw.parquet"):
        (landing.data_dir / table).symlink_to(sample_dir / table)
    (landing.files / "backlog.parquet").symlink_to(sample_dir / f"{source}.parquet")
    backlog_df = spark.read.parquet(str(landing.files)).dropna()
    if source == "usage_events":
        backlog_df = backlog_df.filter(
            "action_type_id = 1 AND usage_count > 0 AND month(event_ts) = 11"
        )
    new_row_df = backlog_df.limit(1).withColumn(
        backlog_df.columns[0], backlog_df[0] * 0 - 1
    )

    job, stream = STREAMS[name](spark, str(landing.data_dir), str(tmp_path / "store"))
    rows_read = count_incremental_rows_read(
        measuring, job, stream, lambda: landing.deliver(collect_rows(new_row_df))
    )
    # The smallest of these stores holds over 20,000 rows, and the largest over 400,000.
    assert 0 < rows_read < 8000


def test_single_row_file_avoids_full_scan_of_stored_adopters(
    spark, measuring, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / "backlog.csv", "header", [(n, 1, 1) for n in range(40_000)])
    job, stream = STREAMS["usage-files"](
        spark, str(landing_dir), str(tmp_path / "store")
    )

    def write_input():
        write_csv(landing_dir / "one.csv", "header", [(7, 2, 1)])

    assert 0 < count_incremental_rows_read(measuring, job, stream, write_input) < 3000
