"""Datasets for the North Star dashboard, aggregated in Spark so the front end only renders them."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import north_star
from growth_metrics.plans.publishing import SUBSCRIBER_VIEW
from growth_metrics.sources.catalog import quote_identifier


@dataclass(frozen=True)
class Dashboard:
    """Three small, lazily evaluated DataFrames that contain all of the dashboard's data.

    ``channel_options`` lists the available channels, regardless of the current filter. ``figures``
    has the volume and every rate, per selected channel and overall. ``preview`` has the first 200
    subscribers that match the filter.
    """

    channel_options: DataFrame
    figures: DataFrame
    preview: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        namespace: str,
        channels: Collection[str] | None = None,
    ) -> "Dashboard":
        """Load the dashboard data from the published subscriber view in ``namespace``.

        Filters to ``channels`` if given, and includes all channels otherwise. An empty selection
        raises an error.
        """
        subscribers = spark.table(quote_identifier(namespace, SUBSCRIBER_VIEW))
        selected = north_star.filter_channels(subscribers, channels)
        return cls(
            north_star.channel_options(subscribers),
            north_star.north_star_metrics(selected),
            north_star.subscriber_preview(selected),
        )
