"""Subscription growth metrics on Spark: ingestion, KPIs, retention analysis and streaming."""

__version__ = "0.1.0"
