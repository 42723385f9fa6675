"""Column expressions shared by most incident jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallystar.functions.text import MatchNormalizer, exact
from tallystar.schema import UNKNOWN


def totals() -> list[Column]:
    """Return the incident and death count aggregates. Deaths are null if no count is known."""
    return [count("*").alias("n_incidents"), F.sum("n_kills").alias("n_deaths")]


def sum_partial_totals() -> list[Column]:
    """Return aggregates that roll up rows already aggregated with ``totals``."""
    return [
        F.sum("n_incidents").alias("n_incidents"),
        F.sum("n_deaths").alias("n_deaths"),
    ]


def is_known(column: str, normalize: MatchNormalizer = exact) -> Column:
    """Check whether a name column is neither null nor the ``UNKNOWN`` placeholder."""
    return col(column).isNotNull() & (normalize(col(column)) != normalize(lit(UNKNOWN)))


def has_country_and_region() -> Column:
    """Check whether a report has the country and region required for every incident."""
    return col("country_id").isNotNull() & col("region_id").isNotNull()


def is_delete() -> Column:
    """Check whether a change log row deletes its report."""
    return col("change_type").eqNullSafe("delete")
