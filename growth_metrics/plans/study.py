"""Retention study: find the actions associated with subscriber retention in the two CSV exports."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.definitions import SNAPSHOT_DATE
from growth_metrics.models.churn import CHURN_ODDS
from growth_metrics.models.features import churn_rows, count_profiles
from growth_metrics.models.logistic import AdoptionModel
from growth_metrics.operators.lift import adopter_count_aggs, class_size_aggs, with_lift
from growth_metrics.sources.csv_exports import (
    read_customers_lenient,
    read_usage_by_header,
)
from growth_metrics.sources.scratch import discarding_scratch
from growth_metrics.sources.tables import local_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyResult:
    """The sample sizes, fitted ``model``, per-action ``findings`` and rejected files (``refused``)."""

    subscribers: int
    churned: int
    not_churned: int
    actions_observed: list[int]
    model: AdoptionModel
    findings: DataFrame
    refused: DataFrame


@discarding_scratch()
def retention_study(
    spark: SparkSession,
    customers_path: str,
    usage_path: str,
    snapshot: date = SNAPSHOT_DATE,
) -> StudyResult:
    """Compute each action's adoption lift and adjusted churn odds ratio, and the training AUC.

    The exports are joined once and aggregated into profiles, reused for lift, fitting and AUC.
    """
    customers, usage = run_concurrently(
        spark,
        lambda: read_customers_lenient(spark, customers_path),
        lambda: read_usage_by_header(spark, usage_path),
    )
    profiles = count_profiles(churn_rows(customers.rows, usage.rows, snapshot))
    model = AdoptionModel.fit(profiles, snapshot)

    population = profiles.selectExpr(
        "*", "row_count * label AS churned", "row_count * (1 - label) AS not_churned"
    )
    adopters = (
        population.withColumn("action_type_id", F.explode("tried"))
        .groupBy("action_type_id")
        .agg(*adopter_count_aggs(F.array_contains("adopted", F.col("action_type_id"))))
    )
    findings = (
        with_lift(adopters, population)
        .select(*adopters.columns, "lift")
        .join(model.odds_ratio_table(spark, CHURN_ODDS), "action_type_id", "left")
        .withColumn("train_auc", F.lit(model.auc(profiles)).cast("double"))
        .orderBy(F.desc("lift"), "action_type_id")
    )

    churned, not_churned = population.agg(*class_size_aggs()).first()
    sample_stats = (
        churned + not_churned,
        churned,
        not_churned,
        list(model.space.actions),
    )
    logger.info(
        "Studied %d subscribers (%d churned, %d not) and the actions %s", *sample_stats
    )
    # Only one row per action. Collect to the driver so the temporary profiles can be deleted.
    findings = local_table(spark, findings.collect(), findings.schema)
    return StudyResult(
        *sample_stats, model, findings, customers.refused.union(usage.refused)
    )
