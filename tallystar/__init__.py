"""Incident analytics on Spark: from raw reports to a validated star schema and its dashboard."""

__version__ = "0.1.0"
