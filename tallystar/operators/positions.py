"""Positional joins that add columns to wide rows without shuffling them.

A report row is several times larger in a shuffle than in Parquet, and that cost doubles if the
subsequent sort spills. Instead, new columns are computed on narrow rows tagged with their position.
Only those are shuffled, back to the task that reads the wide rows, and the two are zipped together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import is_storage_scan, small_splits

POSITION_COLUMN = "_row_position"

# monotonically_increasing_id stores the row offset within a partition in this many low bits.
OFFSET_BITS = 33

# Conversion to Java objects would alter malformed strings and dates in the Gregorian cutover gap.
_LOSSLESS_CODECS = {
    "string": ("binary({})", "string({})"),
    "date": ("unix_date({})", "date_from_unix_date({})"),
    "timestamp": ("unix_micros({})", "timestamp_micros({})"),
}


def join_derived_columns(
    df: DataFrame, derive_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``df`` that ``derive_fn`` keeps, with the columns it computes.

    ``derive_fn`` receives ``df`` with ``POSITION_COLUMN`` added. It must return that column, with
    no duplicate values, and the new columns. Input that is not a direct file scan is materialised
    first, because only a scan has a deterministic row order.
    """
    if not (is_storage_scan(df) and df.inputFiles()):
        df = materialize(df, "positioned")
    with small_splits(df.sparkSession):
        indexed_df = df.withColumn(POSITION_COLUMN, monotonically_increasing_id())
        return join_by_position(indexed_df, derive_fn(indexed_df))


def join_by_position(indexed_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Inner join ``derived_df`` to ``indexed_df`` by row position.

    This is the last step of ``join_derived_columns``, whose ``derive_fn`` may also call it on a few
    columns. ``indexed_df`` must hold all the rows that ``derive_fn`` received, with no filtering,
    repartitioning or reordering.
    """
    base_df = indexed_df.drop(POSITION_COLUMN)
    added_df = derived_df.drop(POSITION_COLUMN)
    wide_df = base_df.selectExpr(*_encode_exprs(base_df))
    n_splits = wide_df.rdd.getNumPartitions()
    if not n_splits:
        return indexed_df.join(derived_df, POSITION_COLUMN).drop(POSITION_COLUMN)
    narrow_df = _align_partitions(
        derived_df.selectExpr(POSITION_COLUMN, *_encode_exprs(added_df)),
        indexed_df,
        n_splits,
    )
    zipped = _zip_dataframes(wide_df, narrow_df)
    return zipped.filter("_2._kept").selectExpr(
        *_decode_exprs(base_df, "_1"), *_decode_exprs(added_df, "_2")
    )


def _align_partitions(
    derived_df: DataFrame, indexed_df: DataFrame, n_splits: int
) -> DataFrame:
    """Pad and order ``derived_df`` to match ``indexed_df``'s partitions; ``_kept`` is false for padding."""
    position_cols = {
        "_split": shiftright(POSITION_COLUMN, OFFSET_BITS).cast("int"),
        "_offset": col(POSITION_COLUMN).bitwiseAND((1 << OFFSET_BITS) - 1),
    }
    split_ids = indexed_df.sparkSession.range(0, n_splits, 1, 1).selectExpr(
        "int(id) AS _split"
    )
    end_markers = (
        indexed_df.select(position_cols["_split"].alias("_split"))
        .union(split_ids)
        .groupBy("_split")
    )
    end_markers = end_markers.agg(
        (count("*") - 1).alias("_offset"), lit(False).alias("_kept")
    )
    matched_df = derived_df.withColumns({**position_cols, "_kept": lit(True)}).drop(
        POSITION_COLUMN
    )
    prev_offset = lag("_offset", 1, -1).over(
        Window.partitionBy("_split").orderBy("_offset")
    )
    return (
        matched_df.unionByName(end_markers, allowMissingColumns=True)
        .repartitionById(n_splits, "_split")
        .withColumn("_gap", (col("_offset") - prev_offset - 1).cast("int"))
        .withColumn("_own", expr("if(_kept, array(true), array())"))
        .withColumn("_kept", explode(expr("concat(array_repeat(false, _gap), _own)")))
        .drop(*position_cols, "_gap", "_own")
    )


def _zip_dataframes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip into structs ``_1`` and ``_2``, using the Java ``RDD.zip`` to keep rows in the JVM."""
    spark = left.sparkSession
    zipped = left._jdf.javaRDD().zip(right._jdf.javaRDD())
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    encoder = encoders.tuple(left._jdf.encoder(), right._jdf.encoder())
    return DataFrame(
        spark._jsparkSession.createDataset(zipped.rdd(), encoder).toDF(), spark
    )


def _encode_exprs(df: DataFrame) -> list[str]:
    return [
        f"{_get_codec(dtype)[0].format(f'`{name}`')} AS `{name}`"
        for name, dtype in df.dtypes
    ]


def _decode_exprs(df: DataFrame, struct_col: str) -> list[str]:
    return [
        f"{_get_codec(dtype)[1].format(f'{struct_col}.`{c}`')} AS `{c}`"
        for c, dtype in df.dtypes
    ]


def _get_codec(dtype: str) -> tuple[str, str]:
    return _LOSSLESS_CODECS.get(dtype, ("{}", "{}"))
