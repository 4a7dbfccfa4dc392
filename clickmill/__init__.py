"""Clickstream analytics on Spark: windowed counts, daily tables, audits and traffic models."""

__version__ = "0.1.0"
