"""Subscription growth metrics on Spark."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.definitions import (
    DEFAULT_DEFINITIONS,
    SNAPSHOT_DATE,
    MetricDefinitions,
)
from growth_metrics.operators.validation import validation_report
from growth_metrics.plans.dashboard import Dashboard
from growth_metrics.plans.publishing import (
    RAW_TABLES,
    attach_raw_tables,
    publish_pages,
    publish_views,
    view_row_counts,
)
from growth_metrics.plans.refresh import RefreshStopped, refresh
from growth_metrics.plans.run_log import RunLog, ValidationLog
from growth_metrics.plans.study import retention_study
from growth_metrics.queries import all_queries
from growth_metrics.queries.inputs import raw_tables
from growth_metrics.session import build_session
from growth_metrics.sources.catalog import quote_identifier
from growth_metrics.sources.scratch import release_scratch
from growth_metrics.streaming.launch import STREAMS, run_live_views

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in ``spark`` or else in a session of its own, whose scratch it releases."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("growth_metrics").setLevel(logging.INFO)
    session = spark or build_session(args.master)
    try:
        _output_results(args.run(session, args), args)
    except RefreshStopped as stopped:
        _output_results({"files": stopped.files}, args)
        raise SystemExit(str(stopped)) from stopped
    finally:
        if spark is None:
            release_scratch(session)


def _output_results(results: Mapping[str, DataFrame], args: argparse.Namespace) -> None:
    for name, table in results.items():
        if args.output:
            table.write.parquet(f"{args.output}/{name}")
            logger.info("Wrote %s/%s", args.output, name)
        else:
            print(name)
            table.show(args.rows, truncate=120)


def _query(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Run a ready-made query on a folder of Parquet tables."""
    return {args.name: all_queries()[args.name](spark, args.data)}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Load both CSV exports into a namespace, publish the views and run the checks."""
    definitions = MetricDefinitions(
        tuple(args.core_actions), args.early_churn_days, args.power_user_percentile
    )
    exports = args.customers, args.usage
    done = refresh(spark, *exports, args.namespace, definitions, args.all_or_nothing)
    results = {"files": done.files, "checks": done.checks}
    if args.store:
        log = RunLog(spark, args.store)
        log.record(
            done.customers.rows, done.usage.rows, definitions=definitions, load=done
        )
        results["history"] = log.history()
    return results


def _validate(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Judge a folder's raw tables PASS or FAIL, record the outcome and notify a failure."""
    report = validation_report(*raw_tables(spark, args.data))
    return {"validation": ValidationLog(spark, args.store).record(report)}


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Compute every panel of the North Star dashboard from a namespace's published view."""
    if args.data:
        attach_raw_tables(spark, args.namespace, args.data)
        publish_views(spark, args.namespace)
    return vars(Dashboard.read(spark, args.namespace, args.channels))


def _pages(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Publish the report pages over a folder's raw tables and action labels."""
    attach_raw_tables(spark, args.namespace, args.data, [*RAW_TABLES, "action_labels"])
    pages = publish_pages(spark, args.namespace)
    return {page: spark.table(quote_identifier(args.namespace, page)) for page in pages}


def _live(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Keep a namespace's views current from streams of customer updates and usage events."""
    views = run_live_views(spark, args.data, args.store, args.namespace, args.every)
    return {"views": view_row_counts(spark, args.namespace, views)}


def _study(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Run the retention study on both CSV exports."""
    study = retention_study(spark, args.customers, args.usage, args.snapshot)
    if args.save_model:
        study.model.save(spark, args.save_model)
    coefficients = study.model.coefficient_table(spark)
    return {
        "findings": study.findings,
        "coefficients": coefficients,
        "refused": study.refused,
    }


def _stream(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Start or resume a streaming job."""
    job, source = STREAMS[args.job](spark, args.data, args.store)
    job.start(source, args.every).awaitTermination()
    return {args.job: job.read()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="growth-metrics", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    locations = {
        "customers": "customer CSV file, folder or pattern",
        "usage": "usage CSV file, folder or pattern",
        "data": "folder of input tables (of CSV files for the usage-files stream)",
        "namespace": "catalog namespace of the raw tables and views",
        "store": "folder in which the job keeps its tables between runs",
    }

    def command(run, required: str, optional: str = "") -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in [*required.split(), *optional.split()]:
            sub.add_argument(
                f"--{name}", required=name in required, help=locations[name]
            )
        sub.add_argument(
            "--output", help="write the results here as Parquet, instead of printing"
        )
        sub.add_argument(
            "--rows", type=int, default=40, help="rows to print of each result"
        )
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        return sub

    command(_query, "data").add_argument("name", choices=all_queries(), metavar="NAME")

    sub = command(_refresh, "customers usage namespace", optional="store")
    sub.add_argument(
        "--core-actions", type=int, nargs="+", help="actions of the North Star"
    )
    sub.add_argument(
        "--early-churn-days", type=int, help="last day on which churn is early"
    )
    sub.add_argument(
        "--power-user-percentile", type=int, help="threshold of total usage"
    )
    sub.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="fail and replace nothing if a file is bad",
    )
    sub.set_defaults(**vars(DEFAULT_DEFINITIONS))

    command(_validate, "data store")

    sub = command(_dashboard, "namespace", optional="data")
    sub.add_argument(
        "--channels", nargs="+", help="reporting channels to keep; all by default"
    )

    command(_pages, "data namespace")

    sub = command(_live, "data store namespace")
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    sub = command(_study, "customers usage")
    sub.add_argument("--snapshot", type=date.fromisoformat, default=SNAPSHOT_DATE)
    sub.add_argument("--save-model", help="new path at which to store the fitted model")

    sub = command(_stream, "data store")
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser
