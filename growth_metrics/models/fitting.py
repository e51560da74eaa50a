"""Fit the adoption model with MLlib and convert the result to named coefficients."""

import statistics
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.models.features import (
    CHANNEL_PREFIX,
    INTERCEPT,
    FeatureSpace,
    class_weight,
    filter_trainable,
)
from growth_metrics.operators.retention import ADOPTION_PREFIX, TENURE


class ConvergenceError(RuntimeError):
    """Raised when the solver reaches the iteration limit without converging."""


@dataclass(frozen=True)
class FitSettings:
    """Regularisation strength and solver stopping criteria.

    The default tolerance brings coefficients within about 1e-6 of the optimum, or within 0.01 for
    channels with a billionth of the rows. Tighter tolerances stall on floating-point rounding.
    """

    inverse_penalty: float = 1.0
    max_iterations: int = 5000
    tolerance: float = 1e-7


DEFAULT_FIT_SETTINGS = FitSettings()


def with_feature_vectors(profiles: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return the trainable profiles with sparse ``features``: flags, then channels, then tenure.

    Flags are scaled but not centred, to preserve sparsity. This affects only the intercept.
    """
    flags = F.transform(
        "adopted", lambda action: F.concat(F.lit(ADOPTION_PREFIX), action)
    )
    features_df = filter_trainable(profiles).withColumns(
        {
            "terms": F.array_append(flags, F.concat(F.lit(CHANNEL_PREFIX), "channel")),
            "tenure": space.tenure.z_score(F.col(TENURE)),
        }
    )
    terms = _indicator_feature_names(space)
    scales = space.scales
    factors = Vectors.dense([scales[term].factor for term in terms])
    for stage in (
        CountVectorizerModel.from_vocabulary(
            terms, inputCol="terms", outputCol="indicators"
        ),
        ElementwiseProduct(
            scalingVec=factors, inputCol="indicators", outputCol="scaled"
        ),
        VectorAssembler(inputCols=["scaled", "tenure"], outputCol="features"),
    ):
        features_df = stage.transform(features_df)
    return features_df.select(*profiles.columns, "features")


def fit_coefficients(
    features_df: DataFrame, space: FeatureSpace, settings: FitSettings
) -> dict[str, float]:
    """Fit on the output of :func:`with_feature_vectors` and return the coefficients by name.

    The fit minimises ``inverse_penalty`` times the class-weighted logistic loss, plus half the sum
    of the squared coefficients (L2 penalty). The intercept isn't penalised.
    """
    weight = class_weight(
        F.col("label"), F.lit(float(space.rows)), F.lit(float(space.positives))
    )
    # MLlib averages the loss, and balanced weights sum to the number of rows.
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (settings.inverse_penalty * space.rows),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    ).fit(features_df.withColumn("weight", F.col("row_count") * weight))
    if model.summary.totalIterations >= settings.max_iterations:
        raise ConvergenceError(
            f"The model didn't converge in {settings.max_iterations} iterations"
        )
    return _named_coefficients(model, space)


def _indicator_feature_names(space: FeatureSpace) -> list[str]:
    return [*space.flag_names.values(), *space.channel_names.values()]


def _named_coefficients(
    model: LogisticRegressionModel, space: FeatureSpace
) -> dict[str, float]:
    values = model.coefficients.toArray().tolist()
    coefficients = dict(
        zip([*_indicator_feature_names(space), TENURE], values, strict=True)
    )
    centring_offset = sum(
        coefficients[flag] * space.actions[action].factor * space.actions[action].mean
        for action, flag in space.flag_names.items()
    )
    # Shifting a constant from the channel coefficients to the intercept changes no prediction. The
    # penalty is minimised at mean 0 but is too weak to enforce that on large data, so centre here.
    channels = space.channel_names.values()
    channel_mean = statistics.fmean(coefficients[channel] for channel in channels)
    coefficients |= {
        channel: coefficients[channel] - channel_mean for channel in channels
    }
    coefficients[INTERCEPT] = model.intercept + centring_offset + channel_mean
    return {name: coefficients[name] for name in space.scales}
