"""Bootstrap estimates of sampling variability in the churn model's odds ratios and their ranks."""

import itertools
import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.models.churn import CHURN_ODDS
from growth_metrics.models.features import PROFILE_COLUMNS, FeatureSpace
from growth_metrics.models.fitting import (
    DEFAULT_FIT_SETTINGS,
    fit_coefficients,
    with_feature_vectors,
)
from growth_metrics.schemas import BIGINT, DOUBLE, INT, build_schema
from growth_metrics.sources.scratch import discarding_scratch, materialize
from growth_metrics.sources.tables import local_table

RESAMPLES = 40
SEED = 17

REFITS_SCHEMA = build_schema(resample=INT, action_type_id=BIGINT, ratio=DOUBLE)

# Poisson(1) probabilities for k = 0..7, scaled to integer frequencies per 10,000.
_POISSON_WEIGHTS = tuple(round(10_000 / math.e / math.factorial(k)) for k in range(8))


@discarding_scratch()
def odds_ratio_stability(
    rows: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Refit the model on bootstrap resamples of the labelled ``rows``; return one row per action.

    Reports the odds ratio and its rank on the full data (1 is the lowest ratio, the action most
    associated with retention). Across the refits, reports the standard error of the log odds ratio,
    the resulting 95% confidence interval, the share of ratios below 1, and rank range and stability.
    """
    if resamples < 2:
        raise ValueError("A spread needs at least two resamples")
    rank_window = Window.partitionBy("resample").orderBy("ratio")
    fits = _fit_resamples(resampled_profiles(rows, resamples, seed), resamples)
    fits = fits.withColumn("place", F.rank().over(rank_window))
    full_fit = fits.filter("resample = 0").selectExpr(
        "action_type_id", f"ratio AS {CHURN_ODDS}", "place AS odds_rank"
    )
    standard_error = F.stddev(F.log("ratio"))
    return (
        full_fit.join(fits.filter("resample > 0"), "action_type_id", "left")
        .groupBy(*full_fit.columns)
        .agg(
            F.count("ratio").alias("resamples"),
            standard_error.alias("log_odds_standard_error"),
            (F.col(CHURN_ODDS) * F.exp(-1.96 * standard_error)).alias("odds_ratio_low"),
            (F.col(CHURN_ODDS) * F.exp(1.96 * standard_error)).alias("odds_ratio_high"),
            F.avg((F.col("ratio") < 1).cast("int")).alias("share_below_one"),
            F.min("place").alias("best_rank"),
            F.max("place").alias("worst_rank"),
            F.avg((F.col("place") == F.col("odds_rank")).cast("int")).alias(
                "share_same_rank"
            ),
        )
        .orderBy("odds_rank", "action_type_id")
    )


def resampled_profiles(rows: DataFrame, resamples: int, seed: int = SEED) -> DataFrame:
    """Materialize profiles with original (``rows_0``) and per-resample (``rows_<n>``) row counts.

    This is a Poisson bootstrap: each subscriber gets a Poisson(1) weight, so all resamples are
    drawn in one pass. Draws come from a hash of the id, so a subscriber's rows are sampled together
    and task retries are deterministic. Rows with a null id are keyed by a hash of their features.
    """
    subscriber_key = F.coalesce("customerid", F.xxhash64(*PROFILE_COLUMNS))
    poisson_lookup = F.concat(
        *(F.array_repeat(F.lit(k), freq) for k, freq in enumerate(_POISSON_WEIGHTS))
    )
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(resamples)),
        lambda resample: poisson_lookup[
            F.pmod(F.hash(F.lit(seed), resample, "key"), sum(_POISSON_WEIGHTS))
        ],
    )
    resample_aggs = (
        F.expr(f"sum(row_count * draws[{n}]) AS rows_{n}")
        for n in range(1, resamples + 1)
    )
    profiles = (
        rows.withColumn("key", subscriber_key)
        .withColumn("draws", draws)
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.sum("row_count").alias("rows_0"), *resample_aggs)
    )
    return materialize(profiles, "resamples")


def _fit_resamples(profiles: DataFrame, resamples: int) -> DataFrame:
    """Return the odds ratios of each resample that has both classes; resample 0 is the full data.

    All fits share the full data's scaling and feature vectors, so their ratios are comparable.
    Classes are balanced separately for each fit.
    """
    spark = profiles.sparkSession
    space = FeatureSpace.measure(profiles.withColumn("row_count", F.col("rows_0")))
    if not space.has_both_classes:
        return local_table(spark, [], REFITS_SCHEMA)
    # Cache for reuse across fits. A lost executor's partitions reload from the materialized table.
    features = materialize(
        with_feature_vectors(profiles, space), "feature-vectors"
    ).persist()
    count_cols = [F.col(f"rows_{resample}") for resample in range(resamples + 1)]
    totals = features.agg(
        *(F.struct(F.sum(c), F.sum(c * F.col("label"))) for c in count_cols)
    ).first()

    def refit(resample: int) -> list[tuple[int, int, float]]:
        num_rows, num_positives = totals[resample]
        resample_space = replace(space, rows=num_rows, positives=num_positives)
        if not resample_space.has_both_classes:
            return []
        weighted = features.withColumn("row_count", count_cols[resample]).filter(
            "row_count > 0"
        )
        coefficients = fit_coefficients(weighted, resample_space, DEFAULT_FIT_SETTINGS)
        return [
            (resample, a, math.exp(coefficients[flag]))
            for a, flag in space.flag_names.items()
        ]

    try:
        fits = run_concurrently(
            spark, *(partial(refit, resample) for resample in range(resamples + 1))
        )
    finally:
        features.unpersist()
    return local_table(spark, itertools.chain.from_iterable(fits), REFITS_SCHEMA)
