"""Operators for repeating groups stored as numbered columns (slots)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when


def nullify_duplicate_slots(df: DataFrame, slot_cols: Sequence[str]) -> DataFrame:
    """Set each slot to null if it duplicates the value of an earlier slot."""
    return df.withColumns(
        {
            slot: when(col(slot).isin(*map(col, slot_cols[:index])), None).otherwise(
                col(slot)
            )
            for index, slot in enumerate(slot_cols[1:], start=1)
        }
    )


def unpivot_slots(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    value_cols: Mapping[str, Sequence[str]],
    indicator_cols: Sequence[str],
) -> DataFrame:
    """Unpivot ``df`` in a single pass to one row per used slot, with its ``slot`` number.

    ``value_cols`` maps each output column to its source column in each slot. The first slot always
    counts as used; later slots count only if their column in ``indicator_cols`` is not null.
    """
    slot_structs = [
        struct(
            lit(index + 1).alias("slot"),
            (col(indicator_col).isNotNull() if index else lit(True)).alias("_in_use"),
            *(
                col(source_cols[index]).alias(name)
                for name, source_cols in value_cols.items()
            ),
        )
        for index, indicator_col in enumerate(indicator_cols)
    ]
    return (
        df.select(*passthrough_cols, inline(array(*slot_structs)))
        .filter("_in_use")
        .drop("_in_use")
    )


def count_used_slots(indicator_cols: Sequence[str]) -> Column:
    """Return the number of rows that ``unpivot_slots`` produces for an input row."""
    return sum(
        (
            col(indicator_col).isNotNull().cast("int")
            for indicator_col in indicator_cols[1:]
        ),
        lit(1),
    )
