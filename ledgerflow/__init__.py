"""Ingest, quality control and fraud analytics for mobile-money transactions on Spark."""

__version__ = "0.1.0"
