"""Parking-ticket analytics on Apache Spark: ingestion, cleaning, reports, models and streaming."""

__version__ = "0.1.0"
