"""Resolve variants of group and city names to canonical names.

Names that differ only in case, accents, Unicode form, spacing or punctuation share a normalised
*spelling*. A spelling is treated as a typo of another if they are one edit apart, occur in the same
area, and the other is much more frequent. To avoid pairwise comparison, each spelling generates the
wildcard patterns it would share with any spelling one edit away, and the most frequent spelling per
pattern becomes the candidate match.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from tallystar.functions.incidents import is_known, totals
from tallystar.operators.groups import top_n_per_group
from tallystar.operators.joins import lookup
from tallystar.operators.ordering import with_global_row_number
from tallystar.sources.scratch import materialize

# Blocking columns for each name column: typos are only matched within the same area.
AREA_COLUMNS = {"group_name": ("country_id",), "city": ("country_id", "state")}

_COORDINATE_COLUMNS = ("latitude", "longitude")

# Patterns for an insertion, a substitution and an adjacent transposition at position i.
# Spellings never contain "*" or "|". Digits are not masked: "Unit 12" is not a typo of "Unit 13".
_WILDCARD_PATTERNS_SQL = """
    array(
        xxhash64(overlay(spelling, '*', i, 0)),
        if(this NOT BETWEEN '0' AND '9' AND this != '',
            xxhash64(overlay(spelling, '*', i, 1)), NULL),
        if(this NOT BETWEEN '0' AND '9' AND next NOT BETWEEN '0' AND '9' AND next != '',
            xxhash64(overlay(spelling, '|', i, 2), least(this, next), greatest(this, next)), NULL))
"""


def name_variants(
    incidents: DataFrame,
    name_cols: Sequence[str] = tuple(AREA_COLUMNS),
    min_ratio: float = 4.0,
    max_short_length: int = 4,
) -> DataFrame:
    """Return one row per ``kind`` (source column) and ``name``, with its ``canonical_name``.

    ``relation`` is ``canonical``, ``restyled`` or ``misspelt``. ``n_incidents`` counts the raw name
    and ``n_merged`` counts all names with the same canonical name. A typo's target must be at least
    ``min_ratio`` times as frequent as the typo. Spellings of up to ``max_short_length`` characters
    must also occur at identical coordinates, because many distinct short names are one edit apart.
    """
    mentions = _extract_mentions(incidents, name_cols)
    counts = mentions.groupBy("kind", "name", "area").count()
    counts = materialize(
        counts.withColumn("spelling", _normalize_name("name")), "name-uses"
    )
    names = counts.groupBy("kind", "spelling", "name").agg(
        F.sum("count").alias("n_incidents")
    )
    most_frequent_name = F.min(struct(-col("n_incidents"), "name"))["name"]
    spellings = names.groupBy("kind", "spelling").agg(
        F.sum("n_incidents").alias("weight"), most_frequent_name.alias("usual_name")
    )
    spellings_with_id = spellings.withColumn("id", monotonically_increasing_id())
    spellings = materialize(spellings_with_id, "spellings")

    blocking_keys = _build_blocking_keys(mentions, counts, max_short_length)
    typos = materialize(
        _find_misspellings(spellings, blocking_keys, min_ratio), "typos"
    )
    typo_counts = typos.groupBy(col("target").alias("id")).agg(
        F.sum("weight").alias("gained")
    )
    canonical = spellings.join(typo_counts, "id", "left").selectExpr(
        "id AS target",
        "usual_name AS canonical_name",
        "weight + coalesce(gained, 0) AS n_merged",
    )
    resolved = spellings.join(typos.drop("weight"), "id", "left").selectExpr(
        "kind",
        "spelling",
        "target IS NOT NULL AS is_typo",
        "coalesce(target, id) AS target",
    )
    relation = (
        when(col("is_typo"), "misspelt")
        .when(col("name") != col("canonical_name"), "restyled")
        .otherwise("canonical")
    )
    return names.join(resolved.join(canonical, "target"), ["kind", "spelling"]).select(
        "kind",
        "name",
        "canonical_name",
        relation.alias("relation"),
        "n_incidents",
        "n_merged",
    )


def with_canonical_names(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace group and city names in ``df`` with the canonical names from ``name_variants``."""
    for kind in (column for column in AREA_COLUMNS if column in df.columns):
        mapping = variants.where(
            (col("kind") == kind) & (col("relation") != "canonical")
        )
        joined = lookup(
            df, mapping.select(col("name").alias(kind), "canonical_name"), [kind]
        )
        df = joined.withColumn(kind, coalesce("canonical_name", kind)).select(
            *df.columns
        )
    return df


def merged_group_ranks(incidents: DataFrame) -> DataFrame:
    """Rank known groups by incident count after merging their name variants.

    ``n_from_variants`` counts the incidents recorded under a non-canonical name.
    """
    with_raw_name = incidents.withColumn("written", col("group_name"))
    merged = with_canonical_names(
        with_raw_name, name_variants(incidents, ["group_name"])
    )
    n_from_variants = count_if(col("written") != col("group_name")).alias(
        "n_from_variants"
    )
    groups = (
        merged.where(is_known("group_name"))
        .groupBy("group_name")
        .agg(*totals(), n_from_variants)
    )
    ranked = with_global_row_number(
        groups, [desc("n_incidents"), "group_name"], "position"
    )
    return ranked.select("position", *groups.columns)


def _extract_mentions(incidents: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per name occurrence, with hashed ``area`` and coordinates (``spot``)."""
    location_hash = lit(None).cast("bigint")
    if set(_COORDINATE_COLUMNS) <= set(incidents.columns):
        location_hash = when(
            expr("abs(latitude) + abs(longitude) > 0"), xxhash64(*_COORDINATE_COLUMNS)
        )
    stack_args = ", ".join(
        f"'{kind}', {kind}, xxhash64({', '.join(AREA_COLUMNS[kind])})"
        for kind in name_cols
    )
    names = expr(f"stack({len(name_cols)}, {stack_args}) AS (kind, name, area)")
    return incidents.select(location_hash.alias("spot"), names).where(
        col("name").isNotNull()
    )


def _build_blocking_keys(
    mentions: DataFrame, counts: DataFrame, max_short_length: int
) -> DataFrame:
    """Return each spelling's blocking keys (``area``), using exact locations for short ones."""
    length = F.length("spelling")
    short_names = counts.where(length <= max_short_length + 1).select(
        "kind", "name", "area", "spelling"
    )
    geocoded = mentions.where("spot IS NOT NULL")
    location_keys = lookup(geocoded, short_names, ["kind", "name", "area"], "inner")
    location_keys = location_keys.select(
        "kind", "spelling", xxhash64("area", "spot").alias("area")
    )
    return (
        counts.where(length > max_short_length)
        .select(location_keys.columns)
        .union(location_keys)
        .distinct()
    )


def _normalize_name(column: str) -> Column:
    """Case-fold a name, strip accents, and collapse punctuation and whitespace to single spaces."""

    # Spark has no built-in for Unicode normalisation. This runs on distinct names only.
    @pandas_udf("string")
    def decompose_and_casefold(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKD").str.casefold()

    unaccented = regexp_replace(
        decompose_and_casefold(column), r"\p{InCombiningDiacriticalMarks}", ""
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def _find_misspellings(
    spellings: DataFrame, blocking_keys: DataFrame, min_ratio: float
) -> DataFrame:
    """Return each misspelling's ``id`` and ``weight``, and the id of its correction (``target``).

    A pattern has a single wildcard, so each window partition is bounded by the alphabet size.
    """
    most_frequent = F.max(struct("weight", "tie_break", "id")).over(
        Window.partitionBy("pattern")
    )
    candidates = (
        spellings.join(blocking_keys, ["kind", "spelling"])
        .selectExpr("*", "explode(sequence(1, length(spelling) + 1)) AS i")
        .selectExpr(
            "*", "substr(spelling, i, 1) AS this", "substr(spelling, i + 1, 1) AS next"
        )
        .withColumn("shape", explode(expr(_WILDCARD_PATTERNS_SQL)))
        .where(col("shape").isNotNull())
        .select(
            "id",
            "weight",
            xxhash64("spelling").alias("tie_break"),
            xxhash64("kind", "area", "shape").alias("pattern"),
        )
        .withColumn("nominee", most_frequent)
        .where("nominee.id != id")
        .where(col("nominee.weight") >= col("weight") * min_ratio)
    )
    matches = top_n_per_group(candidates, ["id"], [desc("nominee")])
    matches = materialize(
        matches.selectExpr("id", "weight", "nominee.id AS target"), "typos"
    )
    # Drop chained matches: a typo of a typo is two edits from the real name, too weak a match.
    return matches.join(matches.selectExpr("id AS target"), "target", "left_anti")
