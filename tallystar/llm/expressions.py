"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column) -> Column:
    """Sum an array of integers as a bigint."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
