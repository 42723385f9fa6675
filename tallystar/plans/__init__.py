"""Incident jobs: cleaning, star schema construction, data quality checks, measures and reports."""
