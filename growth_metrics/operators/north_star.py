"""Breakdowns of the North Star metric: the share of subscribers who adopted every core action.

``detail`` is the output of ``kpis.north_star_subscriber_detail`` or the view published from it.
All functions except the preview also accept its pre-aggregated form (``folded=True``).

Rates are computed over detail rows and are null when there are no rows.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.functions.measures import total
from growth_metrics.operators.reshaping import with_null_row

PREVIEW_ROWS = 200


def channel_options(detail: DataFrame) -> DataFrame:
    """Return the distinct non-null channels available for filtering, sorted."""
    return detail.select("channel").dropna().distinct().orderBy("channel")


def filter_channels(
    detail: DataFrame, channels: Collection[str] | None = None
) -> DataFrame:
    """Filter to the selected reporting channels, all by default. An empty selection is an error."""
    if channels is None:
        return detail
    if isinstance(channels, str) or not channels:
        raise ValueError(
            "The channel selection must be a collection of one or more channels"
        )
    return detail.filter(F.col("channel").isin(list(channels)))


def north_star_headline(detail: DataFrame) -> DataFrame:
    """Return one row with the subscriber row count, North Star, core-action adoption and churn."""
    return _count_by_channel_and_flags(detail).agg(
        total("rows").alias("subscribers"), *_rate_aggs(detail)
    )


def north_star_by_channel(detail: DataFrame) -> DataFrame:
    """Return headline rates per channel, lowest North Star first, with the overall North Star."""
    counts = _count_by_channel_and_flags(detail)
    overall_rate = counts.agg(_flag_rate("north_star_both_core")).scalar()
    return (
        counts.groupBy("channel")
        .agg(total("rows", "has_id").alias("subscribers"), *_rate_aggs(detail))
        .withColumn("overall_north_star", overall_rate)
        .orderBy("north_star", "channel")
    )


def subscriber_volume_by_channel(detail: DataFrame) -> DataFrame:
    """Count subscriber rows with a non-null id per channel, ascending, as context for the rates."""
    subscriber_count = total(_row_count(detail), F.isnotnull("customerid"))
    volumes = detail.groupBy("channel").agg(subscriber_count.alias("subscribers"))
    return volumes.orderBy("subscribers", "channel")


def north_star_by_churn(detail: DataFrame) -> DataFrame:
    """Return one row comparing the North Star of subscribers with and without a cancellation."""
    return _count_by_channel_and_flags(detail).agg(
        total("rows", ~F.col("has_cancel_date")).alias("n_not_churned"),
        total("rows", "has_cancel_date").alias("n_churned"),
        *reversed(_churn_split_aggs()),
        _flag_rate("has_cancel_date").alias("churn_proxy"),
    )


def north_star_metrics(detail: DataFrame) -> DataFrame:
    """Return all rates per channel, plus an overall row with a null channel even for empty input.

    Per channel, ``subscribers`` counts rows with a non-null id; the overall row counts all rows.
    """
    counts = _count_by_channel_and_flags(detail).withColumn(
        "channel", F.explode(F.array("channel", F.lit(None)))
    )
    subscriber_count = total("rows", F.col("has_id") | F.isnull("channel"))
    return (
        with_null_row(counts)
        .groupBy("channel")
        .agg(
            subscriber_count.alias("subscribers"),
            *_rate_aggs(detail),
            *_churn_split_aggs(),
        )
    )


def subscriber_preview(detail: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first subscribers ordered by id, with their North Star flag."""
    return first_by_id(
        detail.select("customerid", "channel", "north_star_both_core"), rows
    )


def first_by_id(subscribers: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``rows`` rows ordered by id (nulls last), then by channel."""
    return subscribers.orderBy(F.asc_nulls_last("customerid"), "channel").limit(rows)


def _adoption_flags(detail: DataFrame) -> list[str]:
    return [name for name in detail.columns if name.startswith("adopted_action_")]


def _row_count(detail: DataFrame) -> Column:
    return F.col("row_count") if "row_count" in detail.columns else F.lit(1)


def _count_by_channel_and_flags(detail: DataFrame) -> DataFrame:
    """Count rows per channel and flag combination, so that several breakdowns share one pass."""
    has_id = F.col("customerid").isNotNull().alias("has_id")
    flags = [*_adoption_flags(detail), "north_star_both_core", "has_cancel_date"]
    return detail.groupBy("channel", has_id, *flags).agg(
        F.sum(_row_count(detail)).alias("rows")
    )


def _flag_rate(flag: str, condition: Column | None = None) -> Column:
    is_match = F.col(flag) if condition is None else F.col(flag) & condition
    return F.try_divide(total("rows", is_match), total("rows", condition))


def _rate_aggs(detail: DataFrame) -> list[Column]:
    return [
        _flag_rate("north_star_both_core").alias("north_star"),
        *(
            _flag_rate(flag).alias(flag.replace("adopted", "adopt"))
            for flag in _adoption_flags(detail)
        ),
        _flag_rate("has_cancel_date").alias("churn_proxy"),
    ]


def _churn_split_aggs() -> list[Column]:
    is_churned = F.col("has_cancel_date")
    return [
        _flag_rate("north_star_both_core", is_churned).alias("north_star_churned"),
        _flag_rate("north_star_both_core", ~is_churned).alias("north_star_not_churned"),
    ]
