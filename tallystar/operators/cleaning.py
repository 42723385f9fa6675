"""Row-level cleaning rules. Each is a projection, so chained rules run in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallystar.functions.dates import make_date_or_null
from tallystar.functions.text import MatchNormalizer, exact


def repair_date_parts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace a month or day of 0, which means "unknown", with 1."""
    return df.withColumns({c: expr(f"if(`{c}` = 0, 1, `{c}`)") for c in columns})


def assemble_date(
    df: DataFrame, year_col: str, month_col: str, day_col: str, output_col: str
) -> DataFrame:
    """Add a date built from three columns, or null if any part is null or the date is invalid."""
    return df.withColumn(output_col, make_date_or_null(year_col, month_col, day_col))


def nullify_placeholders(
    df: DataFrame,
    columns: Sequence[str],
    placeholder: Any,
    normalizer: MatchNormalizer = exact,
) -> DataFrame:
    """Replace a placeholder for unknown values with null."""
    sentinel = normalizer(lit(placeholder))
    return df.withColumns(
        {c: when(normalizer(col(c)) != sentinel, col(c)) for c in columns}
    )


def clamp_min(df: DataFrame, column: str, min_value: int | float) -> DataFrame:
    """Clamp values to at least ``min_value``, preserving nulls and the column's type."""
    bound = lit(min_value).cast(df.schema[column].dataType)
    return df.withColumn(
        column, when(col(column) < bound, bound).otherwise(col(column))
    )


def recode_by_label(
    df: DataFrame,
    code_col: str,
    label_col: str,
    codes: Mapping[str, int],
    normalizer: MatchNormalizer = exact,
) -> DataFrame:
    """Overwrite ``code_col`` with the mapped code for rows whose ``label_col`` is in ``codes``."""
    row_label = normalizer(col(label_col))
    overrides = (
        when(row_label == normalizer(lit(label)), code) for label, code in codes.items()
    )
    return df.withColumn(code_col, coalesce(*overrides, col(code_col)))


def mask_rows(df: DataFrame, condition: Column, values: Mapping[str, Any]) -> DataFrame:
    """Overwrite the given columns with fixed values in rows that match ``condition``."""
    return df.withColumns(
        {
            c: when(condition, lit(value)).otherwise(col(c))
            for c, value in values.items()
        }
    )
