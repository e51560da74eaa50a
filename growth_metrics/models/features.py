"""Inputs of the adoption models: labelled rows, their scaling, channel encoding and class weights.

A labelled row has ``customerid``, its raw ``channel``, a 0/1 ``label``, its tenure, and two sorted
arrays: the actions it ``tried`` (has usage rows for) and those it ``adopted``. It stands for
``row_count`` equal customer rows. Rows without a signup date have no tenure. They help to name the
actions, but are neither fitted nor scored.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.definitions import SNAPSHOT_DATE, UNKNOWN
from growth_metrics.functions.measures import total
from growth_metrics.operators.copies import collapse_duplicates, expand_duplicates
from growth_metrics.operators.joins import look_up
from growth_metrics.operators.ranking import running_totals
from growth_metrics.operators.retention import (
    ADOPTION_PREFIX,
    TENURE,
    label_subscribers,
    net_usage,
    tenure,
)
from growth_metrics.sources.scratch import materialize

PROFILE_COLUMNS = ("label", "channel", TENURE, "tried", "adopted")
CHANNEL_PREFIX = "channel_"
INTERCEPT = "intercept"


@dataclass(frozen=True)
class Scale:
    """The mean and population standard deviation of a feature."""

    mean: float
    deviation: float

    @classmethod
    def from_sums(cls, rows: int, values: int, squares: int) -> "Scale":
        """From integer sums, so that a constant feature has a deviation of exactly 0."""
        if not rows:
            return cls(0.0, 0.0)
        return cls(values / rows, math.sqrt(rows * squares - values**2) / rows)

    @property
    def factor(self) -> float:
        """What turns a distance from the mean into a z-score; 0 for a constant feature."""
        return 1 / self.deviation if self.deviation else 0.0

    def z_score(self, value: Column) -> Column:
        """The standardised value."""
        return (value - self.mean) * self.factor


@dataclass(frozen=True)
class FeatureSpace:
    """What the training rows fix for a model: its features and how they are scaled."""

    rows: int
    positives: int
    actions: dict[int, Scale]
    tenure: Scale
    channels: tuple[str, ...]

    @classmethod
    def measure(cls, profiles: DataFrame) -> "FeatureSpace":
        """Measure the output of :func:`count_profiles`, collecting one row per model term."""
        per_channel = (
            filter_trainable(profiles).groupBy("channel").agg(*_training_sums())
        )
        channels, adopters = run_concurrently(
            profiles.sparkSession,
            per_channel.collect,
            _adopters_by_action(profiles).collect,
        )
        n, positives, day_sum, day_squares = (
            int(sum(channel[name] for channel in channels))
            for name in per_channel.columns[1:]
        )
        actions = {
            action: Scale.from_sums(n, ones, ones) for action, ones in sorted(adopters)
        }
        labels = tuple(sorted(row.channel for row in channels))
        return cls(
            n, positives, actions, Scale.from_sums(n, day_sum, day_squares), labels
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether there is anything to learn."""
        return 0 < self.positives < self.rows

    @property
    def flag_names(self) -> dict[int, str]:
        """The feature name of each action's adoption flag."""
        return {action: f"{ADOPTION_PREFIX}{action}" for action in self.actions}

    @property
    def channel_names(self) -> dict[str, str]:
        """The feature name of each channel's indicator."""
        return {label: CHANNEL_PREFIX + label for label in self.channels}

    @property
    def scales(self) -> dict[str, Scale]:
        """Every term of a model by name, in reporting order, with its scaling."""
        return {
            **{name: self.actions[action] for action, name in self.flag_names.items()},
            TENURE: self.tenure,
            **dict.fromkeys([*self.channel_names.values(), INTERCEPT], Scale(0.0, 1.0)),
        }


def churn_rows(
    customers_raw: DataFrame, usage_raw: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Every subscriber row, labelled 1 if it has a cancellation."""
    return _build_labelled_rows(
        label_subscribers(customers_raw), usage_raw, "cancel_date", snapshot
    )


def conversion_rows(
    customers_raw: DataFrame, usage_raw: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Every row with a signup date, labelled 1 if it has a subscription."""
    signups = customers_raw.filter("signup_date IS NOT NULL").fillna(
        {"channel": UNKNOWN}
    )
    return _build_labelled_rows(signups, usage_raw, "first_subscription_date", snapshot)


def filter_trainable(rows: DataFrame) -> DataFrame:
    """The labelled rows or profiles that have a tenure."""
    return rows.filter(F.col(TENURE).isNotNull())


def count_profiles(rows: DataFrame) -> DataFrame:
    """Store each distinct combination of label and features once, with its ``row_count``.

    Weighting by that count gives the same fit and the same AUC as the rows themselves. The
    solver's many passes then read a table that stops growing long before the customer base does.
    """
    profiles = rows.groupBy(*PROFILE_COLUMNS).agg(F.sum("row_count").alias("row_count"))
    return materialize(profiles, "profiles")


def standardize(rows: DataFrame) -> DataFrame:
    """One row per customer row and numeric feature, with its ``raw_value`` and ``z_score``.

    The features stay a table, numbered from tenure's 0, so there may be any number of them.
    """
    n, _, day_sum, day_squares = map(
        int, filter_trainable(rows).agg(*_training_sums()).first()
    )
    days = Scale.from_sums(n, day_sum, day_squares)
    share = F.try_divide("adopters", F.lit(n))
    flags = running_totals(_adopters_by_action(rows), ["action"], {"place": F.lit(1)})
    flags = materialize(
        flags.select("place", "action", share.alias("mean")), "flag-scales"
    )

    flag = F.array_contains("adopted", F.col("action")).cast("bigint")
    mean = F.col("mean")
    flag_score = F.zeroifnull(F.try_divide(flag - mean, F.sqrt(mean * (1 - mean))))
    is_tenure = F.col("place") == 0
    places = F.explode(F.sequence(F.lit(0), F.lit(flags.count()).cast("bigint")))
    cells = expand_duplicates(filter_trainable(rows)).withColumn("place", places)
    return look_up(cells, flags, "place").select(
        "customerid",
        F.coalesce(F.concat(F.lit(ADOPTION_PREFIX), "action"), F.lit(TENURE)).alias(
            "feature"
        ),
        F.when(is_tenure, F.col(TENURE)).otherwise(flag).alias("raw_value"),
        F.when(is_tenure, days.z_score(F.col(TENURE)))
        .otherwise(flag_score)
        .alias("z_score"),
    )


def channel_categories(training_rows: DataFrame) -> DataFrame:
    """Each training ``channel`` with its ``indicator_position``, from 0 in code point order."""
    channels = training_rows.select("channel").distinct()
    numbered = running_totals(channels, ["channel"], {"place": F.lit(1)})
    # A few labels hold most rows. Stored, the list has a measured size and is broadcast if small.
    position = (F.col("place") - 1).cast("int").alias("indicator_position")
    return materialize(numbered.select("channel", position), "channel-categories")


def one_hot_channel(rows: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Add ``channel_indicators``, one 0/1 entry per category, all 0 for an unseen channel.

    ``indicator_position`` and ``indicator_count`` say the same in sparse form. The indicators are
    an array because channels that differ only in case can't both be column names.
    """
    if categories is None:
        categories = channel_categories(rows)
    zeros = F.array_repeat(F.lit(0), F.col("indicator_count"))
    position = F.col("indicator_position")
    return (
        look_up(rows, categories, "channel")
        .withColumn(
            "indicator_count", categories.agg(F.count("*").cast("int")).scalar()
        )
        .withColumn(
            "channel_indicators",
            F.transform(zeros, lambda _, place: place.eqNullSafe(position).cast("int")),
        )
    )


def class_weight(label: Column, rows: Column, positives: Column) -> Column:
    """The weight that gives each class half of the total: ``rows / (2 * class size)``."""
    return rows / (2 * F.when(label == 1, positives).otherwise(rows - positives))


def balanced_class_weights(rows: DataFrame, label: str = "churn_proxy") -> DataFrame:
    """Add each row's :func:`class_weight` as ``weight``."""
    sizes = rows.agg(
        F.struct(F.count("*").alias("rows"), F.sum(label).alias("positives"))
    )
    weight = class_weight(F.col(label), F.col("sizes.rows"), F.col("sizes.positives"))
    return rows.withColumn("sizes", sizes.scalar()).select(
        *rows.columns, weight.alias("weight")
    )


def _training_sums() -> list[Column]:
    days = F.col(TENURE).cast("decimal(9,0)")
    values = {
        "n": F.lit(1),
        "positives": F.col("label"),
        "days": days,
        "squares": days * days,
    }
    return [
        total(value * F.col("row_count")).alias(name) for name, value in values.items()
    ]


def _adopters_by_action(rows: DataFrame) -> DataFrame:
    adopting = F.col(TENURE).isNotNull() & F.array_contains("adopted", F.col("action"))
    tried = rows.withColumn("action", F.explode("tried"))
    return tried.groupBy("action").agg(total("row_count", adopting).alias("adopters"))


def _build_labelled_rows(
    customers: DataFrame, usage_raw: DataFrame, outcome_date: str, snapshot: date
) -> DataFrame:
    action = F.col("action_type_id")
    action_sets = (
        net_usage(usage_raw)
        .groupBy("customerid")
        .agg(
            F.sort_array(F.collect_list(action)).alias("tried"),
            F.sort_array(F.collect_list(F.when(F.col("uses") > 0, action))).alias(
                "adopted"
            ),
        )
    )
    described = customers.select(
        "customerid",
        F.col(outcome_date).isNotNull().cast("int").alias("label"),
        "channel",
        tenure(snapshot).alias(TENURE),
    )
    return (
        collapse_duplicates(described)
        .join(action_sets, "customerid", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("tried", "adopted")}
        )
    )
