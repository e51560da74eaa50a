"""Churn scoring, outreach lists, holdout evaluation and conversion odds from the adoption model.

``rows`` are the labelled rows from ``features.churn_rows``. All results are associations: usage
totals have no dates, so nothing here shows that using an action prevents churn.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.definitions import SNAPSHOT_DATE
from growth_metrics.functions.measures import total
from growth_metrics.models.features import (
    churn_rows,
    conversion_rows,
    count_profiles,
    filter_trainable,
)
from growth_metrics.models.fitting import DEFAULT_FIT_SETTINGS, FitSettings
from growth_metrics.models.logistic import AdoptionModel
from growth_metrics.operators.copies import expand_duplicates
from growth_metrics.operators.ranking import running_totals
from growth_metrics.operators.retention import TENURE
from growth_metrics.schemas import BIGINT, DOUBLE, STRING, build_schema
from growth_metrics.sources.scratch import discarding_scratch
from growth_metrics.sources.tables import local_table

HOLDOUT_START = date(2025, 12, 1)
OUTREACH_PERCENT = 10
CHURN_ODDS = "adjusted_or_churn_proxy"

TRAINING_METRICS_SCHEMA = build_schema(
    training_rows=BIGINT, churned=BIGINT, train_auc=DOUBLE
)
HOLDOUT_METRICS_SCHEMA = build_schema(
    split=STRING, subscribers=BIGINT, churned=BIGINT, auc=DOUBLE
)


@discarding_scratch()
def fit_churn_model(
    rows: DataFrame,
    snapshot: date = SNAPSHOT_DATE,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> AdoptionModel:
    """Fit the churn model on labelled rows with tenure measured as of ``snapshot``."""
    return AdoptionModel.fit(count_profiles(rows), snapshot, settings)


def score_churn(model: AdoptionModel, rows: DataFrame) -> DataFrame:
    """Return each customer row's label (``churn_proxy``) and predicted ``churn_probability``."""
    return expand_duplicates(model.score(rows)).selectExpr(
        "customerid", "label AS churn_proxy", "probability AS churn_probability"
    )


def score_subscribers(
    model: AdoptionModel, customers_raw: DataFrame, usage_raw: DataFrame
) -> DataFrame:
    """Score subscribers, including unseen ones, using the model's snapshot date and scaling."""
    scored = expand_duplicates(
        model.score(churn_rows(customers_raw, usage_raw, model.snapshot))
    )
    return scored.selectExpr(
        "customerid", "unseen_channel", "probability AS churn_probability"
    )


@discarding_scratch()
def training_quality(rows: DataFrame) -> DataFrame:
    """Fit the model and return one row with the training size, churn count and training AUC."""
    profiles = count_profiles(rows)
    model = AdoptionModel.fit(profiles)
    metrics = (model.space.rows, model.space.positives, model.auc(profiles))
    return local_table(rows.sparkSession, [metrics], TRAINING_METRICS_SCHEMA)


@discarding_scratch()
def holdout_quality(
    rows: DataFrame, holdout_start: date = HOLDOUT_START, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Train on signups before ``holdout_start``, test on the rest, and report each split's AUC.

    Scaling, channel categories and class weights are also derived from the training split only.
    """
    profiles = count_profiles(filter_trainable(rows))
    is_train = F.col(TENURE) > (snapshot - holdout_start).days
    splits = {"train": profiles.filter(is_train), "test": profiles.filter(~is_train)}
    model = AdoptionModel.fit(splits["train"], snapshot)
    counts = [total("row_count"), total("row_count", F.col("label") == 1)]
    metrics = [
        (name, *df.agg(*counts).first(), model.auc(df)) for name, df in splits.items()
    ]
    return local_table(rows.sparkSession, metrics, HOLDOUT_METRICS_SCHEMA)


def outreach_list(
    model: AdoptionModel, rows: DataFrame, percent: int = OUTREACH_PERCENT
) -> DataFrame:
    """Return the top ``percent`` (rounded up) of never-cancelled subscribers by churn risk.

    Ranks start at 1. Customers with multiple rows use their maximum risk. Ties go to the lower id.
    """
    candidates = (
        model.score(rows)
        .filter("customerid IS NOT NULL")
        .groupBy("customerid")
        .agg(
            F.max("probability").alias("churn_probability"),
            F.max("label").alias("cancelled"),
        )
        .filter("cancelled = 0")
    )
    sort_keys = [F.desc("churn_probability"), "customerid"]
    return (
        running_totals(candidates, sort_keys, {"risk_rank": F.lit(1)})
        .filter((F.col("risk_rank") - 1) * 100 < F.col("all_risk_rank") * percent)
        .select("risk_rank", "customerid", "churn_probability")
    )


def conversion_odds(
    customers_raw: DataFrame, usage_raw: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Fit with subscription as the label and return each action's adopter counts and odds ratio."""
    profiles = count_profiles(conversion_rows(customers_raw, usage_raw, snapshot))
    odds_ratios = AdoptionModel.fit(profiles, snapshot).odds_ratio_table(
        profiles.sparkSession, "adjusted_or_conversion"
    )
    is_adopter = F.array_contains("adopted", F.col("action_type_id"))
    return (
        profiles.withColumn("action_type_id", F.explode("tried"))
        .groupBy("action_type_id")
        .agg(
            total("row_count", is_adopter).alias("adopters"),
            total("row_count", is_adopter & (F.col("label") == 1)).alias(
                "converted_adopters"
            ),
        )
        .join(odds_ratios, "action_type_id")
    )
