"""Class-balanced, L2-regularised logistic regression on adoption, tenure and channel.

Adoption flags and tenure are z-scored, so their coefficients and odds ratios are per standard
deviation. Channels are one-hot encoded without scaling; an unseen channel encodes as all zeros.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.definitions import SNAPSHOT_DATE
from growth_metrics.models.features import (
    CHANNEL_PREFIX,
    INTERCEPT,
    FeatureSpace,
    Scale,
    filter_trainable,
)
from growth_metrics.models.fitting import (
    DEFAULT_FIT_SETTINGS,
    FitSettings,
    fit_coefficients,
    with_feature_vectors,
)
from growth_metrics.operators.joins import look_up
from growth_metrics.operators.retention import ADOPTION_PREFIX, TENURE
from growth_metrics.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from growth_metrics.sources.tables import local_table

COEFFICIENTS_SCHEMA = build_schema(
    feature=STRING, coefficient=DOUBLE, odds_factor=DOUBLE, training_rows=BIGINT
)
SAVED_MODEL_SCHEMA = build_schema(
    feature=STRING,
    coefficient=DOUBLE,
    mean=DOUBLE,
    deviation=DOUBLE,
    training_rows=BIGINT,
    positives=BIGINT,
    snapshot=DATE,
)


@dataclass(frozen=True)
class AdoptionModel:
    """A model holding the features, scaling, coefficients and tenure snapshot date for scoring.

    If either class is missing from the training data, the model is not fitted. ``coefficients``
    is then empty, as is every DataFrame that the model returns.
    """

    space: FeatureSpace
    coefficients: dict[str, float]
    snapshot: date

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        snapshot: date = SNAPSHOT_DATE,
        settings: FitSettings = DEFAULT_FIT_SETTINGS,
    ) -> "AdoptionModel":
        """Fit on the output of ``features.count_profiles``, with tenure as of ``snapshot``."""
        space = FeatureSpace.measure(profiles)
        if not space.has_both_classes:
            return cls(space, {}, snapshot)
        return cls(
            space,
            fit_coefficients(with_feature_vectors(profiles, space), space, settings),
            snapshot,
        )

    @property
    def is_fitted(self) -> bool:
        """Whether the model was fitted, which requires both classes in the training data."""
        return bool(self.coefficients)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``unseen_channel`` to the labelled rows that have a tenure.

        The probability is that of label 1 under balanced classes. It is suitable for ranking, but
        overestimates the true rate of a rare outcome.
        """

        def get_coefficient(feature: str) -> float:
            return self.coefficients.get(feature, 0.0)

        # Log-odds contribution of each adopted action, and the baseline with no actions adopted.
        action_effects = {
            action: get_coefficient(name) * self.space.actions[action].factor
            for action, name in self.space.flag_names.items()
        }
        baseline = get_coefficient(INTERCEPT) - sum(
            effect * self.space.actions[action].mean
            for action, effect in action_effects.items()
        )
        map_entries = ", ".join(
            f"{action}L, {effect!r}D" for action, effect in action_effects.items()
        )
        effect_map = F.expr(f"map({map_entries})").cast("map<bigint,double>")
        log_odds = (
            F.aggregate(
                "adopted",
                F.lit(baseline),
                lambda acc, x: acc + F.zeroifnull(effect_map[x]),
            )
            + self.space.tenure.z_score(F.col(TENURE)) * get_coefficient(TENURE)
            + F.zeroifnull("channel_effect")
        )
        channel_effects = local_table(
            df.sparkSession,
            [
                (label, get_coefficient(name))
                for label, name in self.space.channel_names.items()
            ],
            build_schema(channel=STRING, channel_effect=DOUBLE),
        )
        scored = look_up(filter_trainable(df), channel_effects, "channel").select(
            *df.columns,
            F.isnull("channel_effect").alias("unseen_channel"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )
        return scored.filter(F.lit(self.is_fitted))

    def auc(self, profiles: DataFrame) -> float | None:
        """Compute the exact area under the ROC curve, giving tied scores half credit.

        Returns ``None`` if the model isn't fitted or either class is missing from the profiles.
        """
        if (
            not self.is_fitted
            or filter_trainable(profiles).select("label").distinct().count() < 2
        ):
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="row_count", numBins=0
        )
        return evaluator.evaluate(self.score(profiles))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients and odds factors for actions, tenure, channels and intercept."""
        rows = [
            (name, coef, math.exp(coef), self.space.rows)
            for name, coef in self.coefficients.items()
        ]
        return local_table(spark, rows, COEFFICIENTS_SCHEMA)

    def odds_ratios(self) -> dict[int, float]:
        """Return each action's odds ratio, adjusted for the other actions, tenure and channel."""
        flag_names = self.space.flag_names if self.is_fitted else {}
        return {
            action: math.exp(self.coefficients[name])
            for action, name in flag_names.items()
        }

    def odds_ratio_table(self, spark: SparkSession, column: str) -> DataFrame:
        """Return :meth:`odds_ratios` as ``action_type_id`` and ``column``, lowest ratio first."""
        rows = sorted(self.odds_ratios().items(), key=lambda row: row[::-1])
        return local_table(
            spark, rows, build_schema(action_type_id=BIGINT, **{column: DOUBLE})
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new ``path`` as a Parquet table with one row per feature."""
        metadata = (self.space.rows, self.space.positives, self.snapshot)
        rows = [
            (name, self.coefficients.get(name), scale.mean, scale.deviation, *metadata)
            for name, scale in self.space.scales.items()
        ]
        local_table(spark, rows, SAVED_MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdoptionModel":
        """Load a model written by :meth:`save`."""
        feature_rows = {
            row.feature: row
            for row in spark.read.schema(SAVED_MODEL_SCHEMA).parquet(path).collect()
        }

        def get_scale(feature: str) -> Scale:
            return Scale(feature_rows[feature].mean, feature_rows[feature].deviation)

        def get_feature_suffixes(prefix: str) -> list[str]:
            return [
                name.removeprefix(prefix)
                for name in feature_rows
                if name.startswith(prefix)
            ]

        metadata = feature_rows[INTERCEPT]
        actions = sorted(map(int, get_feature_suffixes(ADOPTION_PREFIX)))
        space = FeatureSpace(
            metadata.training_rows,
            metadata.positives,
            {action: get_scale(f"{ADOPTION_PREFIX}{action}") for action in actions},
            get_scale(TENURE),
            tuple(sorted(get_feature_suffixes(CHANNEL_PREFIX))),
        )
        fitted_features = space.scales if space.has_both_classes else ()
        return cls(
            space,
            {name: feature_rows[name].coefficient for name in fitted_features},
            metadata.snapshot,
        )
