"""Window expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Sum a non-null column over the preceding rows of an ordered window; 0 for the first row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - col(column)
