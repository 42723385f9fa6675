"""Split skewed groups into size-bounded tiles so that every pair of members still shares a tile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallystar.operators.joins import lookup


def assign_tiles(
    df: DataFrame,
    weight: Column,
    max_weight: int,
    row_key: Column,
    is_resolved: Column | None = None,
) -> DataFrame:
    """Add a bigint ``tile`` to rows with a ``group`` column, replicating rows of oversized groups.

    A group whose total ``weight`` is within ``max_weight`` forms a single tile. A larger group is
    hash-partitioned by ``row_key`` into blocks of about that weight, and each pair of blocks forms
    a tile. Rows matching ``is_resolved`` need no comparison with each other, so they are paired
    only with unresolved rows.
    """
    is_resolved = lit(False) if is_resolved is None else is_resolved

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / max_weight)

    count_exprs = count_blocks(~is_resolved).alias("_open"), count_blocks(
        is_resolved
    ).alias("_done")
    block_counts = df.groupBy("group").agg(*count_exprs)
    non_default_counts = block_counts.filter("_open != 1 OR _done != 0")
    with_counts = (
        lookup(df, non_default_counts, ["group"])
        .fillna({"_open": 1, "_done": 0})
        .filter("_open > 0")
    )

    n_open = col("_open")
    n_done = col("_done")
    row_hash = xxhash64(row_key)
    block = when(is_resolved, n_open + pmod(row_hash, n_done)).otherwise(
        pmod(row_hash, n_open)
    )
    last_partner = when(is_resolved, n_open).otherwise(n_open + n_done) - 1
    partners = explode(sequence(lit(0).cast("bigint"), last_partner))
    tile = xxhash64(
        "group", least("_block", "_partner"), greatest("_block", "_partner")
    )
    return (
        with_counts.select("*", block.alias("_block"), partners.alias("_partner"))
        .filter("_block != _partner OR _open + _done = 1")
        .select(*df.columns, tile.alias("tile"))
    )
