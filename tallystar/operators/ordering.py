"""Distributed row numbers, running totals, ranks and medians with no single-task bottleneck.

An unpartitioned or heavily skewed window moves its rows to one task. These operators instead
range-partition the data by the sort order, compute within each range, and add the offset from the
preceding ranges. The sorted ranges are materialised first, so that every pass and any retried
task sees the same partition boundaries.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from tallystar.functions.windows import exclusive_running_sum
from tallystar.operators.joins import join_null_safe, lookup
from tallystar.operators.positions import OFFSET_BITS
from tallystar.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_OFFSET_COLUMN = "_offset"


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    start: int = 1,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at ``start``.

    Unless ``n_ranges`` is given, Spark coalesces small partitions based on their compressed size.
    """
    sorted_df = _range_partition_and_sort(df, order_by, n_ranges)
    row_number = (
        _lookup_by_range(_collect_range_offsets(sorted_df, lit(1)))
        + col(_OFFSET_COLUMN)
        + start
    )
    return sorted_df.withColumn(output_col, row_number).drop(
        _RANGE_COLUMN, _OFFSET_COLUMN
    )


def with_preceding_total(
    df: DataFrame, order_by: Sequence[str | Column], weight_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive running sum of the integer column ``weight_col`` in the given order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    range_offsets = _collect_range_offsets(sorted_df, col(weight_col))
    local_sum = exclusive_running_sum(
        weight_col, Window.partitionBy(_RANGE_COLUMN).orderBy(_OFFSET_COLUMN)
    )
    return (
        sorted_df.repartitionById(len(range_offsets), _RANGE_COLUMN)
        .withColumn(output_col, _lookup_by_range(range_offsets) + local_sum)
        .drop(_RANGE_COLUMN, _OFFSET_COLUMN)
    )


def with_position_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], lead_col: str
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``next`` value of ``lead_col``."""
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    segment_keys = [*keys, _RANGE_COLUMN]
    group_window = Window.partitionBy(*keys).orderBy(_RANGE_COLUMN)
    boundaries = (
        sorted_df.groupBy(*segment_keys)
        .agg(
            count("*").alias("_rows"), min_by(lead_col, _OFFSET_COLUMN).alias("_first")
        )
        .select(
            *segment_keys,
            exclusive_running_sum("_rows", group_window).alias("_earlier"),
            lead("_first").over(group_window).alias("_following"),
        )
        .filter((col("_earlier") > 0) | col("_following").isNotNull())
    )
    segment_window = Window.partitionBy(*segment_keys).orderBy(_OFFSET_COLUMN)
    is_segment_end = lead(_OFFSET_COLUMN).over(segment_window).isNull()
    new_cols = {
        "position": coalesce("_earlier", lit(0)) + F.row_number().over(segment_window),
        "next": when(is_segment_end, col("_following")).otherwise(
            lead(lead_col).over(segment_window)
        ),
    }
    # Only a range's first and last groups can span ranges, so at most two rows each are broadcast.
    joined = join_null_safe(sorted_df, broadcast(boundaries), segment_keys, "left")
    return joined.withColumns(new_cols).select(*df.columns, *new_cols)


def lower_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group, given each value's frequency in ``weight_col``.

    For an even count the lower middle value is used, so the result has the type of ``value_col``.
    """
    sorted_df = _range_partition_and_sort(
        counts.select(*keys, value_col, weight_col), [*keys, value_col]
    )
    segment_keys = [*keys, _RANGE_COLUMN]
    group_window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum(weight_col).over(group_window) + 1, 1)
    contains_median = col("_middle").between(1, col(weight_col))
    median_segments = (
        sorted_df.groupBy(*segment_keys)
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumn(
            "_middle",
            median_rank
            - exclusive_running_sum(weight_col, group_window.orderBy(_RANGE_COLUMN)),
        )
        .filter(contains_median)
        .drop(weight_col)
    )
    preceding_weight = exclusive_running_sum(
        weight_col, Window.partitionBy(*segment_keys).orderBy(_OFFSET_COLUMN)
    )
    return (
        join_null_safe(sorted_df, median_segments, segment_keys, "inner")
        .withColumn("_middle", col("_middle") - preceding_weight)
        .filter(contains_median)
        .select(*keys, col(value_col).alias("median"))
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` within its group by descending ``value_col``, with nulls last.

    The window runs only over each group's distinct values. This suits count columns, which have
    low cardinality regardless of the number of rows.
    """
    n_greater = exclusive_running_sum(
        "count", Window.partitionBy(*keys).orderBy(desc_nulls_last(value_col))
    )
    ranks = (
        df.groupBy(*keys, value_col)
        .count()
        .select(*keys, value_col, (n_greater + 1).alias(output_col))
    )
    return lookup(df, ranks, [*keys, value_col], "inner", null_safe=True)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column], n_ranges: int | None = None
) -> DataFrame:
    partitioned = (
        df.repartitionByRange(n_ranges, *order_by)
        if n_ranges
        else df.repartitionByRange(*order_by)
    )
    offset = monotonically_increasing_id().bitwiseAND((1 << OFFSET_BITS) - 1)
    position_cols = {_RANGE_COLUMN: spark_partition_id(), _OFFSET_COLUMN: offset}
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(position_cols),
        "sorted-ranges",
    )


def _collect_range_offsets(sorted_df: DataFrame, weight: Column) -> list[int]:
    """Return the total ``weight`` preceding each range, collecting only one value per range."""
    totals = dict(sorted_df.groupBy(_RANGE_COLUMN).agg(F.sum(weight)).collect())
    sizes = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return list(itertools.accumulate(sizes, initial=0))


def _lookup_by_range(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[{_RANGE_COLUMN}]")
