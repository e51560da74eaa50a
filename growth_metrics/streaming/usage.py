"""Streaming jobs that incrementally update the usage tables from CSV files or events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.functions.measures import clamp_non_negative, total
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.plans.incremental import UsageTotals
from growth_metrics.schemas import BIGINT, USAGE_SCHEMA, build_schema
from growth_metrics.sources.batch_table import BatchTable
from growth_metrics.sources.csv_exports import FILE_REPORT_SCHEMA, read_by_position
from growth_metrics.sources.tables import file_stream
from growth_metrics.sources.text_files import scan_text
from growth_metrics.streaming.job import StreamingJob

ADOPTERS_SCHEMA = build_schema(customerid=BIGINT, action_type_id=BIGINT)
ACTION_METRICS_SCHEMA = build_schema(
    action_type_id=BIGINT,
    usage_rows=BIGINT,
    total_usage=BIGINT,
    adopting_customers=BIGINT,
)


def watch_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of new text files in a directory. Files must be moved in when complete.

    A micro-batch reads all new files, so a file with multiple splits is still validated as a whole.
    """
    return scan_text(file_stream(spark), input_dir)


class UsageFileLoader(StreamingJob):
    """Loads usage CSV files from :func:`watch_folder` with the same validation as the batch load.

    Stores accepted records in ``rows``, a per-file report in ``files``, and cumulative metrics
    per action in ``figures``.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(store)
        self.files = BatchTable(spark, f"{store}/files", FILE_REPORT_SCHEMA)
        self.rows = BatchTable(spark, f"{store}/usage", USAGE_SCHEMA)
        self.adopters = BatchTable(
            spark, f"{store}/adopters", ADOPTERS_SCHEMA, key="customerid"
        )
        self.figures = BatchTable(
            spark, f"{store}/figures", ACTION_METRICS_SCHEMA, _sum_action_metrics
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        export = read_by_position(USAGE_SCHEMA, batch)
        self.files.append(batch_id, export.files)
        self.rows.append(batch_id, export.rows)
        usage = self.rows.read_batch(batch_id)

        adoptions = usage.filter("total_usage > 0 AND customerid IS NOT NULL").select(
            ADOPTERS_SCHEMA.names
        )
        existing_adoptions = self.adopters.read(batch_id, keys_of=adoptions)
        self.adopters.append(
            batch_id, adoptions.distinct().subtract(existing_adoptions)
        )

        usage_deltas = usage.withColumns(
            {"usage_rows": F.lit(1), "total_usage": clamp_non_negative("total_usage")}
        )
        adoption_deltas = self.adopters.read_batch(batch_id).withColumn(
            "adopting_customers", F.lit(1)
        )
        self.figures.append(
            batch_id,
            _sum_action_metrics(union_by_name([usage_deltas, adoption_deltas])),
        )

    def read(self) -> DataFrame:
        return self.figures.read()


class UsageTotalsStream(StreamingJob):
    """Deduplicates an event stream and aggregates it into usage totals per customer and action."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(store)
        self.totals = UsageTotals(spark, store)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch)

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .withColumnRenamed("merged_events", "event_count")
            .drop("is_new")
        )


def _sum_action_metrics(changes: DataFrame) -> DataFrame:
    return changes.groupBy("action_type_id").agg(
        total("usage_rows").alias("usage_rows"),
        F.sum("total_usage").alias("total_usage"),
        total("adopting_customers").alias("adopting_customers"),
    )
