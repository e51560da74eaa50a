"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

This follows Learn then Test (Angelopoulos et al., 2021). Labelled documents are split into training
and holdout sets by a hash of their id. Candidate cutoffs are fitted on the training set and tested
on the holdout set. In each stratum, very loose cutoffs are tightened towards the candidates while
the exact binomial bound on the false rejection rate stays within the limit. Fixed-sequence testing
needs no correction within a stratum, and a Bonferroni correction is applied across strata.

At the configured confidence level, the combined rules meet the false rejection limit in all strata
simultaneously, measured over good documents that pass the base checks. This assumes the labelled
documents are a random sample. No rules apply to strata with too few labels to certify the bound.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.llm import binomial
from growth_metrics.llm.frames import (
    get_consistent_labels,
    column,
    join_lookup,
    read_parameters,
    filter_by_derived_columns,
    unique_column_name,
    write_parameters,
)
from growth_metrics.llm.quality_signals import RATIOS, Ratio, measure_quality
from growth_metrics.llm.tasks import Batches, Columns, map_batches
from growth_metrics.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from growth_metrics.sources.scratch import materialize

# Cutoffs are quantized to fixed log-scale levels, eight per doubling, so histograms are exact.
LEVELS_PER_DOUBLING = 8
MIN_RATIO = 2**-8
MAX_LEVEL = 16 * LEVELS_PER_DOUBLING

STRATA_SCHEMA = build_schema(
    stratum=STRING,
    n_good=BIGINT,
    slack=INT,
    n_rejected=BIGINT,
    false_rejection_bound=DOUBLE,
)


@dataclass(frozen=True)
class RiskLimit:
    """The target false rejection bound and the settings for fitting candidate cutoffs.

    ``loss_ratio`` is the cost of rejecting a good document relative to accepting a bad one.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 70
    loss_ratio: float = 5.0


@dataclass(frozen=True)
class Thresholds:
    """Calibrated cutoffs for the quality rules.

    A rule rejects a text whose quantized ratio exceeds its ``levels`` entry plus the stratum's
    slack. ``strata`` follows ``STRATA_SCHEMA``, with a null ``slack`` for uncertified strata.
    """

    levels: Mapping[Ratio, int]
    stratify_by: Sequence[str]
    strata: DataFrame

    def cutoffs(self) -> DataFrame:
        """Return ``strata`` with a row per ``rule`` and its maximum allowed ratio, for review."""
        levels = F.create_map(
            *(F.lit(x) for r, n in self.levels.items() for x in (r.name, n))
        )
        rules = F.explode(levels.cast("map<string,int>")).alias("rule", "level")
        cutoff = MIN_RATIO * F.pow(
            2.0, (F.col("level") + F.col("slack")) / LEVELS_PER_DOUBLING
        )
        return self.strata.select("*", rules).withColumn("cutoff", cutoff).drop("level")

    def save(self, path: str) -> None:
        """Write the rules and per-stratum calibration results to a new ``path``."""
        rules = [
            {"ratio": asdict(ratio), "level": level}
            for ratio, level in self.levels.items()
        ]
        spark = self.strata.sparkSession
        self.strata.write.parquet(f"{path}/strata")
        write_parameters(
            spark, f"{path}/rules", rules=rules, stratify_by=self.stratify_by
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Thresholds":
        """Load thresholds written by :meth:`save`.

        The bound holds for texts from the same distribution as the labelled sample.
        """
        params = read_parameters(spark, f"{path}/rules")
        levels = {Ratio(**rule["ratio"]): rule["level"] for rule in params["rules"]}
        strata = spark.read.schema(STRATA_SCHEMA).parquet(f"{path}/strata")
        return cls(levels, tuple(params["stratify_by"]), strata)


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    stratify_by: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
    ratios: Sequence[Ratio] = RATIOS,
) -> Thresholds:
    """Calibrate cutoffs on all documents with a ``quality`` label (1 for good, 0 for bad).

    Null and conflicting labels are ignored, duplicate ids count once, and null is its own stratum.
    Only histograms are shuffled by stratum, so a dominant stratum does not cause skew.
    """
    texts = docs.select("doc_id", _stratum_key(stratify_by).alias("stratum"), "text")
    labelled = join_lookup(
        texts, get_consistent_labels(labels, "quality"), "doc_id", "inner"
    )
    sample = materialize(
        measure_quality(labelled, ["doc_id", "stratum", "label"])
        .filter("NOT base_failed")
        .groupBy("doc_id", "stratum", "label")
        .agg(
            *(
                F.max(_quantize_ratio(ratio)).alias(f"level_{i}")
                for i, ratio in enumerate(ratios)
            )
        ),
        "quality-sample",
    )
    level_cols = {ratio: F.col(f"level_{i}") for i, ratio in enumerate(ratios)}
    is_holdout = F.pmod(F.xxhash64("doc_id"), F.lit(100)) < limit.holdout_percent

    levels = _propose_cutoffs(sample.filter(~is_holdout), level_cols, limit.loss_ratio)
    excess = F.array_max(
        F.array(F.lit(0), *(level_cols[ratio] - n for ratio, n in levels.items()))
    )
    holdout = (
        sample.filter(is_holdout)
        .filter("label = 1")
        .select("stratum", excess.alias("excess"))
    )
    return Thresholds(
        levels,
        tuple(stratify_by),
        materialize(_calibrate_slack(holdout, limit), "strata"),
    )


def apply_quality_rules(
    docs: DataFrame, thresholds: Thresholds, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``broken_rules`` and ``kept`` to the result of ``measure_quality``.

    ``kept`` is false if ``base_failed`` is set or any rule is violated. A ratio equal to its
    cutoff passes. Each row is evaluated on its own text and stratum, regardless of its id.
    """
    join_key = unique_column_name(docs, "stratum")
    slack_col = unique_column_name(docs, "slack")
    keyed_docs = docs.withColumn(
        join_key, F.xxhash64(_stratum_key(thresholds.stratify_by))
    )
    signals = measure_quality(
        keyed_docs, [*(docs.columns if keep is None else keep), join_key]
    )
    slack_lookup = thresholds.strata.select(F.xxhash64("stratum"), "slack").toDF(
        join_key, slack_col
    )

    violations = (
        F.when(_quantize_ratio(ratio) > level + F.col(slack_col), ratio.name)
        for ratio, level in thresholds.levels.items()
    )
    return (
        join_lookup(signals, slack_lookup, join_key, "left")
        .withColumn(
            "broken_rules", F.array_compact(F.array(*violations).cast("array<string>"))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop(join_key, slack_col)
    )


def drop_low_quality(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, preserving the input columns."""
    input_cols = ["text", *thresholds.stratify_by]
    return filter_by_derived_columns(
        docs, lambda df: apply_quality_rules(df, thresholds), "kept", input_cols
    )


def find_min_safe_slack(
    excess_counts: Mapping[int, int], max_rate: float, significance: float
) -> int | None:
    """Return the smallest slack that passes the binomial test, or None if none does.

    ``excess_counts`` maps each slack to the number of good documents that need it to pass.
    """
    trials = sum(excess_counts.values())
    n_rejected = 0
    min_slack = None
    for slack in sorted({0, *excess_counts}, reverse=True):
        if binomial.binomial_cdf(n_rejected, trials, max_rate) > significance:
            break
        min_slack = slack
        n_rejected = n_rejected + excess_counts.get(slack, 0)
    return min_slack


def _stratum_key(column_names: Sequence[str]) -> Column:
    values = F.array(*(column(name).cast("string") for name in column_names))
    return F.to_json(values.cast("array<string>"))


def _quantize_ratio(ratio: Ratio) -> Column:
    log_ratio = F.log2(F.greatest(ratio.value / MIN_RATIO, F.lit(1.0)))
    return F.least(F.ceil(LEVELS_PER_DOUBLING * log_ratio), F.lit(MAX_LEVEL)).cast(
        "int"
    )


def _propose_cutoffs(
    sample: DataFrame, level_cols: Mapping[Ratio, Column], loss_ratio: float
) -> dict[Ratio, int]:
    """Greedily select rules and cutoffs by their gain on the documents not yet rejected.

    Ties between cutoffs are broken by taking the median. Rules with no positive gain are omitted.
    """
    cutoffs = {}
    while remaining_rules := [ratio for ratio in level_cols if ratio not in cutoffs]:
        levels = F.posexplode(
            F.array(*(level_cols[ratio] for ratio in remaining_rules))
        )
        rejection_gain = (
            F.when(F.col("label") == 0, 1.0).otherwise(-loss_ratio).alias("worth")
        )
        histograms = (
            sample.select(levels, rejection_gain).groupBy("pos", "col").sum("worth")
        )
        gains = np.zeros((len(remaining_rules), MAX_LEVEL))
        for rule_idx, level, total in sorted(histograms.collect()):
            gains[rule_idx, :level] += total
        if gains.max() <= 0:
            break
        rule_idx = gains.max(axis=1).argmax()
        best_levels = np.flatnonzero(gains[rule_idx] == gains.max())
        cutoffs[remaining_rules[rule_idx]] = cutoff = int(
            best_levels[len(best_levels) // 2]
        )
        sample = sample.filter(level_cols[remaining_rules[rule_idx]] <= cutoff)
    return cutoffs


def _calibrate_slack(holdout: DataFrame, limit: RiskLimit) -> DataFrame:
    significance = (1 - limit.confidence) / max(
        holdout.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(stratum: str, histogram: list[tuple[int, int]]) -> tuple:
        slack = find_min_safe_slack(
            dict(histogram), limit.false_rejection, significance
        )
        trials = sum(count for _, count in histogram)
        if slack is None:
            return stratum, trials, None, 0, 0.0
        errors = sum(count for excess, count in histogram if excess > slack)
        return (
            stratum,
            trials,
            slack,
            errors,
            binomial.clopper_pearson_upper_bound(errors, trials, significance),
        )

    def calibrate_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield list(
                zip(
                    *(calibrate_stratum(**row) for row in batch.to_pylist()),
                    strict=True,
                )
            )

    histogram = F.map_from_entries(F.collect_list(F.struct("excess", "count"))).alias(
        "histogram"
    )
    histograms = (
        holdout.groupBy("stratum", "excess").count().groupBy("stratum").agg(histogram)
    )
    return map_batches(histograms, calibrate_batches, STRATA_SCHEMA)
