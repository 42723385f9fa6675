"""Skew-resistant joins using broadcasting, key salting and Bloom filters."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import (
    fits_broadcast,
    is_storage_scan,
    get_shuffle_partitions,
)

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 18


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: Callable[[], pa.Table] | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys
    are salted to spread their rows over several tasks. Callers that can compute the ``hot_keys``
    of ``df`` more cheaply can pass a function as ``hot``; it is called only if needed.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    join_fn = join_null_safe if null_safe else DataFrame.join
    if fits_broadcast(table):
        return join_fn(df, broadcast(table), list(keys), how)
    if not is_storage_scan(table):
        # Spark greatly overestimates join and aggregate sizes; materialise to get the actual size.
        return lookup(
            df, materialize(table, "lookup"), keys, how, null_safe=null_safe, hot=hot
        )
    return salted_join(
        df, table, keys, how, hot() if hot else hot_keys(df, keys), join_fn
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_counts: pa.Table,
    join_fn: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join with salting to spread each key in ``salt_counts`` (from ``hot_keys``) across tasks."""
    if not salt_counts.num_rows:
        return join_fn(df, table, list(keys), how)

    salt_counts_df = broadcast(df.sparkSession.createDataFrame(salt_counts))
    key_hash = _key_hash(df, keys)
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salts = side.withColumn("_key_hash", key_hash).join(
            salt_counts_df, "_key_hash", "left"
        )
        return with_salts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    # Salting by input partition id also spreads identical rows and is deterministic on task retry.
    left = add_salt(df, pmod(spark_partition_id(), n_salts))
    right = add_salt(table, explode(sequence(lit(0).cast("bigint"), n_salts - 1)))
    return join_fn(left, right, [*keys, "_salt"], how).drop("_salt")


def sparse_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: Callable[[], pa.Table] | None = None,
) -> DataFrame:
    """Run a ``lookup`` optimised for a wide or large ``df`` in which few rows have a match.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled.
    """
    table = table if is_storage_scan(table) else materialize(table, "lookup")
    if fits_broadcast(table):
        return lookup(df, table, keys, how)

    candidates, unmatched = split_by_bloom_filter(df, table, keys)
    joined = lookup(candidates, table, keys, how, hot=hot)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``table``'s keys."""
    key_hash = _key_hash(df, keys)
    word_index = pmod(key_hash, lit(FILTER_WORDS)).alias("_word")
    one = lit(1).cast("bigint")
    hash_bits = (
        call_function("shiftleft", one, F.hash(key_hash, lit(seed)))
        for seed in range(3)
    )
    bitmask = functools.reduce(Column.bitwiseOR, hash_bits)
    bloom_filter = table.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def ordered_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join and return the rows sorted by ``keys``, using a single shuffle.

    Keys must be unique on each side and are compared null-safely. Both sides are unioned and sorted
    so that each row directly follows its match. Joining and then sorting would shuffle twice.
    """
    payload = struct(*(column for column in table.columns if column not in keys))
    packed_table = table.select(*keys, payload.alias("_offered"))
    unioned = df.unionByName(packed_table, allowMissingColumns=True).repartitionByRange(
        *keys
    )
    table_first_window = Window.partitionBy(*keys).orderBy(col("_offered").isNull())
    paired = unioned.withColumn("_partner", lag("_offered").over(table_first_window))
    return paired.filter("_partner IS NOT NULL").select(*df.columns, "_partner.*")


def hot_keys(df: DataFrame, keys: Sequence[str], weight: str | None = None) -> pa.Table:
    """Return the hash and salt count of each key larger than an average shuffle partition.

    There cannot be more hot keys than shuffle partitions, so they are safe to collect.
    If ``df`` is pre-aggregated, ``weight`` names the column holding the original row counts.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    row_count = F.sum(weight) if weight else count("*")
    key_counts = df.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
        row_count.alias("count")
    )
    avg_partition_rows = key_counts.agg(F.sum("count") / n_partitions).scalar()
    salt_counts = key_counts.select(
        "_key_hash", ceil(col("count") / avg_partition_rows).alias("_salts")
    )
    return salt_counts.filter(col("_salts") > 1).toArrow()


def no_hot_keys() -> pa.Table:
    """Return an empty ``hot_keys`` result, for inputs whose keys are known to be unique."""
    return pa.table({})


def star_join(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join a fact table to ``dimensions``, a mapping from foreign key column to dimension table."""
    joined = fact
    for key, dimension in dimensions.items():
        # Detect hot keys on the original fact table to avoid running the earlier joins.
        hot_key_fn = functools.partial(hot_keys, fact, [key])
        joined = lookup(joined, dimension, [key], how, hot=hot_key_fn)
    return joined


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on shared columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``df`` so that both sides hash identically."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
