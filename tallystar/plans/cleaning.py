"""Clean and deduplicate raw reports into incidents, and audit the effect of each cleaning rule.

Rule order matters. Deduplication runs after date repair but before any other value is normalized,
so two reports that differ only in ``Unknown`` versus null are both kept.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tallystar.functions.dates import is_valid_date
from tallystar.functions.fingerprints import row_fingerprint
from tallystar.functions.incidents import has_country_and_region
from tallystar.functions.text import MatchNormalizer, exact
from tallystar.operators import cleaning as rules
from tallystar.operators.groups import top_n_per_group, mark_duplicates
from tallystar.operators.joins import (
    hot_keys,
    no_hot_keys,
    split_by_bloom_filter,
    sparse_lookup,
)
from tallystar.operators.ordering import with_global_row_number
from tallystar.operators.positions import (
    POSITION_COLUMN,
    join_by_position,
    join_derived_columns,
)
from tallystar.schema import (
    DUPLICATE_KEY,
    EXTENT_CODES,
    INCIDENT_COLUMNS,
    RAW_ONLY_COLUMNS,
    UNKNOWN,
)
from tallystar.sources.scratch import materialize, stores_only_result
from tallystar.sources.sizes import is_storage_scan, estimate_partition_count

# Fingerprint of a report's deduplication key. Identifies an incident across loads and builds.
REPORT_KEY = "report_key"

# Sort order for assigning incident ids.
INCIDENT_SORT_COLUMNS = ("date", "src_row_id")

# The only raw columns that must be read to detect duplicate reports.
IDENTIFYING_COLUMNS = (
    "src_row_id",
    "year",
    "month",
    "day",
    *(column for column in DUPLICATE_KEY if column != "date"),
)

# Maps each name column to the temporary column for its canonical spelling (non-exact matching only).
_CANONICAL_NAME_COLUMNS = {
    name: f"_least_{name}" for name in ("state", "city", "group_name")
}


def add_report_date(reports_df: DataFrame) -> DataFrame:
    """Add ``date`` and ``date_status`` (missing, impossible, repaired or exact).

    The reported ``month`` and ``day`` are left unchanged; ``repair_date_parts`` rewrites them.
    """
    date_parts_df = reports_df.selectExpr("*", "month AS _month", "day AS _day")
    repaired_df = rules.repair_date_parts(date_parts_df, ["_month", "_day"])
    date_status = (
        when(expr("year IS NULL OR month IS NULL OR day IS NULL"), "missing")
        .when(~is_valid_date("year", "_month", "_day"), "impossible")
        .otherwise(expr("if(month = 0 OR day = 0, 'repaired', 'exact')"))
    )
    dated_df = rules.assemble_date(repaired_df, "year", "_month", "_day", "date")
    return dated_df.withColumn("date_status", date_status).drop("_month", "_day")


def has_impossible_date() -> Column:
    """Return whether a row from ``add_report_date`` has an invalid calendar date."""
    return col("date_status") == "impossible"


def add_date_and_report_key(reports_df: DataFrame) -> DataFrame:
    """Apply ``add_report_date`` and add ``report_key``, which is null for an invalid date."""
    dated_df = add_report_date(reports_df)
    report_key = when(~has_impossible_date(), row_fingerprint(dated_df, DUPLICATE_KEY))
    return dated_df.withColumn(REPORT_KEY, report_key)


def filter_valid_reports(reports_df: DataFrame) -> DataFrame:
    """Apply ``add_report_date`` and drop reports with an invalid date or no location.

    Also supports streaming DataFrames. Country and region are part of the deduplication key, so
    dropping reports without a location this early does not change which duplicates are kept.
    """
    return add_report_date(reports_df).filter(
        has_country_and_region() & ~has_impossible_date()
    )


def add_report_key(valid_df: DataFrame, matching: MatchNormalizer = exact) -> DataFrame:
    """Add ``report_key`` to the output of ``filter_valid_reports``."""
    if matching is exact:
        return valid_df.withColumn(REPORT_KEY, row_fingerprint(valid_df, DUPLICATE_KEY))
    normalized_cols = {
        c: f"_{c}"
        for c, dtype in valid_df.dtypes
        if c in DUPLICATE_KEY and dtype == "string"
    }
    normalized_df = valid_df.withColumns(
        {alias: matching(col(c)) for c, alias in normalized_cols.items()}
    )
    report_key = row_fingerprint(
        normalized_df, [normalized_cols.get(column, column) for column in DUPLICATE_KEY]
    )
    return normalized_df.withColumn(REPORT_KEY, report_key).drop(
        *normalized_cols.values()
    )


def get_invalid_date_reports(reports_df: DataFrame) -> DataFrame:
    """Return the unmodified reports that cleaning rejects for an invalid date."""
    return (
        add_report_date(reports_df)
        .filter(has_impossible_date())
        .drop("date", "date_status")
    )


def clean_reports(
    reports_df: DataFrame,
    tie_break_cols: Sequence[str] = (),
    matching: MatchNormalizer = exact,
) -> DataFrame:
    """Clean and deduplicate reports, keeping the lowest ``src_row_id`` for each incident.

    Does not assign incident ids. The plan is lazy and has a single shuffle, which includes
    ``report_key`` and only the columns used downstream.
    """
    keyed_df = add_report_key(filter_valid_reports(reports_df), matching)
    return normalize_values(
        top_n_per_group(keyed_df, [REPORT_KEY], ["src_row_id", *tie_break_cols]),
        matching,
    )


def assign_incident_ids(
    incidents_df: DataFrame, columns: Sequence[str], start: int = 1
) -> DataFrame:
    """Return ``columns`` with a sequential ``incident_id`` assigned in date order, nulls first."""
    sort_cols = [
        *INCIDENT_SORT_COLUMNS,
        *([REPORT_KEY] if REPORT_KEY in columns else []),
    ]
    narrow_df = incidents_df.select(*dict.fromkeys([*sort_cols, *columns]))
    numbered_df = with_global_row_number(
        narrow_df,
        sort_cols,
        "incident_id",
        start,
        estimate_partition_count(incidents_df),
    )
    return numbered_df.select("incident_id", *columns)


def build_working_table(
    reports_df: DataFrame, unique_ids: bool = False, matching: MatchNormalizer = exact
) -> DataFrame:
    """Build the full incident table, with all columns and an ``incident_id``.

    Deduplication, id assignment and canonical spellings for names that are equal under ``matching``
    are computed on a narrow projection. The results are joined back to the wide rows, which are
    never shuffled. Set ``unique_ids`` to skip tie-breaking if ``src_row_id`` is known to be
    non-null and unique.
    """
    assign_ids = (
        _assign_ids_with_unique_row_ids if unique_ids else _assign_ids_with_tie_break
    )

    def derive_columns(placed: DataFrame) -> DataFrame:
        ids_df = assign_ids(placed, matching)
        return (
            ids_df
            if matching is exact
            else _add_canonical_names(ids_df, placed, matching)
        )

    wide_df = reports_df.select(
        *(c for c in INCIDENT_COLUMNS if c not in ("incident_id", "date"))
    )
    numbered_df = join_derived_columns(wide_df, derive_columns)
    if matching is not exact:
        numbered_df = numbered_df.withColumns(
            {
                c: coalesce(canonical_col, c)
                for c, canonical_col in _CANONICAL_NAME_COLUMNS.items()
            }
        )
    return normalize_values(add_report_date(numbered_df), matching).select(
        *INCIDENT_COLUMNS
    )


def _assign_ids_with_unique_row_ids(
    placed: DataFrame, matching: MatchNormalizer
) -> DataFrame:
    return assign_incident_ids(
        clean_reports(placed, matching=matching), [POSITION_COLUMN]
    )


def _assign_ids_with_tie_break(
    placed: DataFrame, matching: MatchNormalizer
) -> DataFrame:
    """Assign incident ids when ``src_row_id`` may be null or repeated.

    Only duplicates that tie on the lowest ``src_row_id`` are compared on their other columns.
    """
    valid_df = filter_valid_reports(placed)
    top_two_df = top_n_per_group(
        add_report_key(valid_df, matching), [REPORT_KEY], ["src_row_id"], 2
    )
    key_window = Window.partitionBy(REPORT_KEY).orderBy("src_row_id")
    row_id = struct("src_row_id")
    flags = {
        "is_first": row_number().over(key_window) == 1,
        "is_tied": lead(row_id).over(key_window).eqNullSafe(row_id),
    }
    columns = [*INCIDENT_SORT_COLUMNS, REPORT_KEY, POSITION_COLUMN, "is_tied"]
    deduped_df = top_two_df.withColumns(flags).filter("is_first").select(*columns)

    # The report key is half the size of a narrow row and is only needed to order incidents with
    # the same date and src_row_id, so drop it from rows that cannot collide.
    collisions_df = materialize(
        valid_df.groupBy(*INCIDENT_SORT_COLUMNS).count().filter("count > 1"),
        "shared-ids",
    )
    maybe_colliding_df, unique_df = split_by_bloom_filter(
        deduped_df, collisions_df, INCIDENT_SORT_COLUMNS
    )
    compact_df = maybe_colliding_df.unionByName(
        unique_df.drop(REPORT_KEY), allowMissingColumns=True
    )
    ids_df = assign_incident_ids(compact_df, columns)

    tied_df = ids_df.filter("is_tied").drop(POSITION_COLUMN)
    candidates_df = add_report_key(
        split_by_bloom_filter(valid_df, tied_df, INCIDENT_SORT_COLUMNS)[0], matching
    )
    selected_df = top_n_per_group(
        candidates_df, [REPORT_KEY], ["src_row_id", *_get_tie_break_columns(placed)]
    )
    resolved_df = tied_df.join(
        selected_df.select(REPORT_KEY, POSITION_COLUMN), REPORT_KEY
    )
    return (
        ids_df.filter("NOT is_tied")
        .unionByName(resolved_df)
        .select("incident_id", POSITION_COLUMN)
    )


def _get_tie_break_columns(reports_df: DataFrame) -> list[str]:
    return [
        c
        for c in INCIDENT_COLUMNS
        if c in reports_df.columns and c not in DUPLICATE_KEY
    ]


def get_incidents_by_report_key(
    reports_df: DataFrame, ids_df: DataFrame, matching: MatchNormalizer = exact
) -> DataFrame:
    """Return the full cleaned rows of the incidents whose ``report_key`` is in ``ids_df``.

    Deduplication leaves the rows partitioned and sorted by that key, so the join does not shuffle
    them again. Ties on ``src_row_id`` are broken by the other columns, which keeps the result
    deterministic.
    """
    incidents_df = clean_reports(
        reports_df, _get_tie_break_columns(reports_df), matching
    )
    numbered_df = incidents_df.join(
        ids_df.select(REPORT_KEY, "incident_id"), REPORT_KEY
    )
    return numbered_df.select(*INCIDENT_COLUMNS)


def rejected_reports(reports_df: DataFrame) -> DataFrame:
    """Return the full rows that cleaning rejects, with ``reason`` and, for duplicates, ``duplicate_of``.

    ``src_row_id`` must be unique. Rejections are determined from the keys alone, and the few
    rejected rows are then fetched in a second scan.
    """
    rejected_df = sparse_lookup(
        reports_df, _rejections(reports_df), ["src_row_id"], "inner", hot=no_hot_keys
    )
    return rejected_df.select(
        *reports_df.columns, "reason", "duplicate_of", "n_same_key"
    )


@stores_only_result
def _rejections(reports_df: DataFrame) -> DataFrame:
    keys_df = add_date_and_report_key(reports_df).select(
        "src_row_id", REPORT_KEY, has_country_and_region().alias("located")
    )
    is_duplicate = col("src_row_id") > col("first_id")
    reason = (
        when(col(REPORT_KEY).isNull(), "impossible_date")
        .when(is_duplicate, "duplicate")
        .when(~col("located"), "no_location")
    )
    marked_df = mark_duplicates(
        materialize(keys_df, "report-keys"), REPORT_KEY, "src_row_id"
    )
    return marked_df.select(
        "src_row_id",
        reason.alias("reason"),
        when(is_duplicate, col("first_id")).alias("duplicate_of"),
        when(is_duplicate, col("n_same_key")).alias("n_same_key"),
    ).filter(col("reason").isNotNull())


def cleaning_audit(reports_df: DataFrame) -> DataFrame:
    """Return the input, affected and output row counts for each cleaning rule, in order.

    All rules are counted in a single pass by first aggregating to one row per deduplication key.
    """
    keyed_df = add_date_and_report_key(reports_df).withColumn(
        "recoded_extent", col("prop_dam_extent_id")
    )
    keyed_df = rules.recode_by_label(
        keyed_df, "recoded_extent", "prop_dam_extent", EXTENT_CODES
    )
    has_key = col(REPORT_KEY).isNotNull()

    def count_retained_if(condition):
        return min_by(when(has_key & condition, 1).otherwise(0), "src_row_id")

    is_recoded = ~col("recoded_extent").eqNullSafe(col("prop_dam_extent_id"))
    affected_counts = {
        "month_zero": count_if(col("month") == 0),
        "day_zero": count_if(col("day") == 0),
        "impossible_date": count_if(~has_key),
        "duplicate": greatest(count_if(has_key) - 1, lit(0)),
        "state_unknown": count_retained_if(col("state") == UNKNOWN),
        "city_unknown": count_retained_if(col("city") == UNKNOWN),
        "no_location": count_retained_if(~has_country_and_region()),
        "negative_value": count_retained_if(
            has_country_and_region() & (col("prop_value") < 0)
        ),
        "extent_recoded": count_retained_if(has_country_and_region() & is_recoded),
    }
    filter_rules = {"impossible_date", "duplicate", "no_location"}

    per_key_counts = {"reports": F.count("*"), **affected_counts}
    totals_df = (
        keyed_df.groupBy(REPORT_KEY)
        .agg(*(count.alias(name) for name, count in per_key_counts.items()))
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in per_key_counts))
    )
    stack_rows, n_in = [], "reports"
    for step, rule in enumerate(affected_counts, start=1):
        n_out = f"{n_in} - {rule}" if rule in filter_rules else n_in
        stack_rows.append(f"{step}, '{rule}', {n_in}, {rule}, {n_out}")
        n_in = n_out
    return totals_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (step, rule, n_in, n_affected, n_out)"
    )


def normalize_values(
    incidents_df: DataFrame, matching: MatchNormalizer = exact
) -> DataFrame:
    """Apply the value normalization rules. Must run after deduplication."""
    incidents_df = rules.repair_date_parts(incidents_df, ["month", "day"])
    incidents_df = rules.nullify_placeholders(
        incidents_df, ["state", "city"], UNKNOWN, matching
    )
    incidents_df = rules.clamp_min(incidents_df, "prop_value", 0)
    incidents_df = rules.recode_by_label(
        incidents_df, "prop_dam_extent_id", "prop_dam_extent", EXTENT_CODES, matching
    )
    return incidents_df.drop("date_status", *RAW_ONLY_COLUMNS)


def _add_canonical_names(
    ids_df: DataFrame, placed: DataFrame, matching: MatchNormalizer
) -> DataFrame:
    """Add the canonical spelling of each name, or null if the row already uses it.

    The canonical spelling is the lexicographically smallest variant across all incidents.
    """
    ids_df = ids_df if is_storage_scan(ids_df) else materialize(ids_df, "ids")
    names_df = join_by_position(
        placed.select(POSITION_COLUMN, *_CANONICAL_NAME_COLUMNS),
        ids_df.select(POSITION_COLUMN),
    )
    names_df = materialize(names_df, "names")
    for name_col, canonical_col in _CANONICAL_NAME_COLUMNS.items():
        spellings_df = names_df.select(
            name_col, matching(col(name_col)).alias("form")
        ).distinct()
        canonical_df = spellings_df.groupBy("form").agg(
            F.min(name_col).alias(canonical_col)
        )
        variants_df = (
            spellings_df.join(canonical_df, "form")
            .filter(col(name_col) != col(canonical_col))
            .drop("form")
        )
        updates_df = sparse_lookup(
            placed.select(POSITION_COLUMN, name_col), variants_df, [name_col], "inner"
        )
        ids_df = sparse_lookup(
            ids_df, updates_df.drop(name_col), [POSITION_COLUMN], hot=no_hot_keys
        )
    return ids_df
