"""Text normalisation for matching, and dashboard formatting of captions, dates and percentages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    dayofmonth,
    lit,
    lower,
    month,
    replace,
    rtrim,
    when,
    year,
)

# Normalises a text column for comparison and sorting.
MatchNormalizer = Callable[[Column], Column]


def exact(text: Column) -> Column:
    """Return the text unchanged, so case, whitespace and Unicode form all affect matching."""
    return text


def folded(text: Column) -> Column:
    """Lowercase the text and trim trailing spaces. "I" maps to "i" in every locale."""
    return lower(replace(rtrim(text), lit("I"), lit("i")))


def format_caption(template: str, *values: Column) -> Column:
    """Fill each ``{}`` in a template. Nulls render as empty, so the result is never null."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), lit(literal)]
    return concat_ws("", *parts)


def format_short_date(date: Column) -> Column:
    """Format a date as month/day/year without zero padding, such as ``3/7/1998``."""
    parts = (month(date), dayofmonth(date), year(date))
    return when(date.isNotNull(), format_caption("{}/{}/{}", *parts))


def rounded_percent(part: Column, total: Column) -> Column:
    """Round ``100 * part / total`` to an integer, half away from zero; null if ``total`` is 0.

    Uses integer division because floating-point error would round 29 of 200 (14.5%) to 14.
    """
    part = part.cast("decimal(20,0)")
    total = total.cast("decimal(20,0)")
    divisor = when(total != 0, F.abs(total) * 2)
    magnitude = call_function("div", F.abs(part) * 200 + F.abs(total), divisor)
    return when((part < 0) == (total < 0), magnitude).otherwise(-magnitude)
