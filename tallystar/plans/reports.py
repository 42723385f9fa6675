"""Report tables: the data behind charts, rankings and drill-downs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count_distinct,
    desc,
    equal_null,
    explode,
    grouping,
    grouping_id,
    lag,
    lit,
    map_from_entries,
    min_by,
    rank,
    sequence,
    struct,
    when,
)

from tallystar.functions.dates import CALENDAR_END, CALENDAR_START, calendar_year
from tallystar.functions.geo import grid_cell_columns, has_valid_coordinates
from tallystar.functions.incidents import is_known, sum_partial_totals, totals
from tallystar.operators.groups import top_n_rows
from tallystar.operators.joins import join_null_safe, lookup, star_join
from tallystar.operators.ordering import lower_median, rank_descending
from tallystar.plans import dimensions, facts
from tallystar.plans.slicers import Slicers
from tallystar.plans.star import MAIN_FACT, StarSchema
from tallystar.schema import ATTACK_TYPES, CODE_LISTS, COUNTRIES
from tallystar.sources.scratch import materialize

PLACE_LEVELS = ("region_id", "country_id", "state", "city")


def aggregate_by_year(incidents: DataFrame, *by: str) -> DataFrame:
    """Aggregate totals by group and calendar year. Dates outside the calendar get a null year."""
    return incidents.groupBy(*by, calendar_year().alias("year")).agg(*totals())


def country_year_totals(star: StarSchema) -> DataFrame:
    """Aggregate totals by country and year from the fact and date dimension, as a dashboard does."""
    fact_with_year = lookup(
        star[MAIN_FACT], star["dim_dates"].select("date", "year"), ["date"]
    )
    return fact_with_year.groupBy("country_id", "year").agg(*totals())


def rank_country_year_totals(star: StarSchema) -> DataFrame:
    """Return ``country_year_totals`` with each country's rank across all years."""
    ranks = star["dim_countries"].selectExpr(
        "country_id", "rank_terror_attacks AS country_rank"
    )
    return lookup(country_year_totals(star), ranks.distinct(), ["country_id"])


def compare_totals(
    tables: Mapping[str, DataFrame], keys: Sequence[str], name_template: str
) -> DataFrame:
    """Reconcile two named tables of totals, flagging in ``matches`` whether they agree.

    ``name_template`` builds the column names from ``{side}`` and ``{measure}``. A group missing
    from one side gets 0 incidents on that side.
    """
    incident_columns, death_columns = (
        [name_template.format(side=side, measure=measure) for side in tables]
        for measure in ("incidents", "deaths")
    )
    left, right = (
        table.select(*keys, "n_incidents", "n_deaths").toDF(*keys, *names)
        for table, *names in zip(
            tables.values(), incident_columns, death_columns, strict=True
        )
    )
    joined = join_null_safe(left, right, keys, "full").fillna(0, incident_columns)
    matches = equal_null(*incident_columns) & equal_null(*death_columns)
    return joined.select(
        *keys, *incident_columns, *death_columns, matches.alias("matches")
    )


def aggregate_by_day(incidents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate totals for every calendar day, including days without incidents."""
    daily_totals = incidents.groupBy("date").agg(*totals())
    return calendar.join(daily_totals, "date", "left").fillna({"n_incidents": 0})


def aggregate_by_city(incidents: DataFrame) -> DataFrame:
    """Aggregate totals by city, per country and worldwide, where same-named cities are merged."""
    place_keys = ["country_id", "city"]
    scope = (
        when(grouping("country_id") == 1, "world").otherwise("country").alias("scope")
    )
    return (
        incidents.groupBy(*place_keys)
        .agg(*totals())
        .groupingSets([place_keys, ["city"]], *place_keys)
        .agg(scope, *sum_partial_totals())
        .select("scope", *place_keys, "n_incidents", "n_deaths")
    )


def rollup_totals(
    incidents: DataFrame, levels: Sequence[str] = PLACE_LEVELS
) -> DataFrame:
    """Roll up totals at every ``depth`` of a hierarchy, from 0 (grand total) to the leaf level."""
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    return (
        incidents.groupBy(*levels)
        .agg(*totals())
        .rollup(*levels)
        .agg(depth, *sum_partial_totals())
        .select("depth", *levels, "n_incidents", "n_deaths")
    )


def slicer_cube(incidents: DataFrame) -> DataFrame:
    """Cube totals over the four main slicers. ``totalled_over`` is the grouping id bitmask.

    Incidents are pre-aggregated, so the 16x row expansion applies only to per-country totals.
    """
    attributes = ["year", "region_id", "attack_type_id", "target_type_id"]
    return (
        aggregate_by_year(incidents, "country_id", *attributes[1:])
        .cube(*attributes)
        .agg(
            grouping_id().cast("int").alias("totalled_over"),
            *sum_partial_totals(),
            count_distinct("country_id").alias("n_countries"),
        )
        .select("totalled_over", *attributes, "n_incidents", "n_deaths", "n_countries")
    )


def get_top_countries(incidents: DataFrame, count: int = 3) -> DataFrame:
    """Return the countries with the most incidents."""
    totals_by_label = incidents.groupBy("country_id", "country").agg(*totals())
    countries = totals_by_label.groupBy("country_id").agg(
        F.max("country").alias("country"), *sum_partial_totals()
    )
    return top_n_rows(countries, [desc("n_incidents"), "country", "country_id"], count)


def get_top_groups(star: StarSchema, count: int = 2) -> DataFrame:
    """Return the known groups with the most incidents, and where each is most active."""
    attributed = star.incidents.filter(is_known("group_name"))
    groups = dimensions.build_group_profiles(attributed, star.pairs(COUNTRIES))
    return top_n_rows(groups, [desc("n_incidents"), "group_name"], count)


def deadliest_leaderboards(star: StarSchema) -> DataFrame:
    """Rank all countries, then all groups, by the death count of their deadliest incident."""
    groups = star.group_leaders(summaries=False)
    entries = (
        star.country_leaders()
        .selectExpr("'country' AS board", "country AS name", "date", "n_kills")
        .union(groups.selectExpr("'group'", "group_name", "date", "n_kills"))
    )
    ranked = rank_descending(
        materialize(entries, "leaderboards"), ["board"], "n_kills", "place"
    )
    sort_columns = ["board", "place", "name"]
    return ranked.select(*sort_columns, "date", "n_kills").orderBy(*sort_columns)


def compute_country_trends(incidents: DataFrame) -> DataFrame:
    """Compute incidents, yearly change, running total and rank for every country and calendar year."""
    year_entry = when(col("year").isNotNull(), struct("year", "n_incidents"))
    all_years = sequence(lit(CALENDAR_START.year), lit(CALENDAR_END.year))
    series = (
        aggregate_by_year(incidents, "country_id")
        .groupBy("country_id")
        .agg(map_from_entries(collect_list(year_entry)).alias("counts"))
        .withColumn("year", explode(all_years))
        .selectExpr("country_id", "year", "coalesce(counts[year], 0) AS n_incidents")
    )
    country_window = Window.partitionBy("country_id").orderBy("year")
    rank_window = Window.partitionBy("year").orderBy(desc("n_incidents"))
    return series.withColumns(
        {
            "yearly_change": col("n_incidents")
            - lag("n_incidents").over(country_window),
            "running_total": F.sum("n_incidents").over(country_window),
            "year_rank": rank().over(rank_window),
        }
    )


def map_cells(incidents: DataFrame) -> DataFrame:
    """Compute totals, centroid and most frequent country for each non-empty one-degree grid cell."""
    axes = ("latitude", "longitude")
    top_country = min_by("country_id", struct(-col("n_incidents"), "country_id"))
    return (
        incidents.filter(has_valid_coordinates())
        .groupBy(*grid_cell_columns(1), "country_id")
        .agg(*totals(), *(F.sum(axis).alias(axis) for axis in axes))
        .groupBy("cell_lat", "cell_lon")
        .agg(
            *sum_partial_totals(),
            *(
                (F.sum(axis) / F.sum("n_incidents")).alias(f"mean_{axis}")
                for axis in axes
            ),
            top_country.alias("main_country_id"),
        )
    )


def aggregate_property_damage(incidents: DataFrame) -> DataFrame:
    """Aggregate damage by country and extent: the total and exact lower median of known values."""
    keys = ["country_id", "prop_dam_extent_id"]
    value_counts = incidents.groupBy(*keys, "prop_value").agg(
        F.count("*").alias("count"), F.sum("prop_value").alias("subtotal")
    )
    value_counts = materialize(value_counts, "damage-values")
    has_value = col("prop_value") > 0
    sums = value_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_incidents"),
        F.sum(when(has_value, col("count")).otherwise(0)).alias("n_valued"),
        F.sum("subtotal").cast("decimal(28,2)").alias("total_value"),
    )
    medians = lower_median(value_counts.filter(has_value), keys, "prop_value", "count")
    return join_null_safe(
        sums, medians.withColumnRenamed("median", "median_value"), keys, "left"
    )


def hostage_outcomes(incidents: DataFrame) -> DataFrame:
    """Compute each group's distribution of hostage outcomes alongside the overall distribution."""
    outcome = "hostkid_outcome_id"
    with_outcome = incidents.filter(col(outcome).isNotNull())
    counts = materialize(
        with_outcome.groupBy("group_name", outcome).agg(*totals()), "hostage-outcomes"
    )

    def percent_of(*partition_keys):
        return (
            col("n_incidents")
            * 100.0
            / F.sum("n_incidents").over(Window.partitionBy(*partition_keys))
        )

    # The unpartitioned window is safe here: its input has only one row per outcome code.
    overall = counts.groupBy(outcome).agg(*sum_partial_totals())
    overall = overall.select(outcome, percent_of().alias("pct_overall"))
    shares = lookup(
        counts.withColumn("pct_of_group", percent_of("group_name")), overall, [outcome]
    )
    return shares.select(*counts.columns, "pct_of_group", "pct_overall")


def denormalize_incidents(star: StarSchema) -> DataFrame:
    """Return one row per incident, with its codes resolved to dimension labels.

    Each place id maps to exactly one name, so state and city are read from the working table.
    """
    lookups = {
        code_list.slot_ids[0]: dimensions.get_display_labels(
            star.pairs(code_list), code_list
        ).toDF(code_list.slot_ids[0], code_list.label)
        for code_list in CODE_LISTS
    }
    lookups["date"] = star["dim_dates"].select("date", "weekday_name")
    lookups["group_name"] = star["dim_groups"].select("group_name", "group_name_id")
    incidents = star.incidents.select(
        "incident_id", "state", "city", "n_kills", *lookups
    )
    return star_join(incidents, lookups).select(
        "incident_id",
        "date",
        "weekday_name",
        "region",
        "country",
        "state",
        "city",
        "attack_type",
        "target_type",
        "target_subtype",
        "weap_type",
        "weap_subtype",
        "prop_dam_extent",
        "hostkid_outcome",
        "group_name_id",
        "n_kills",
    )


def aggregate_selections_by_year(star: StarSchema, slicers: Slicers) -> DataFrame:
    """Aggregate totals by selection and calendar year."""
    measures = {"n_incidents": lit(1), "n_deaths": col("n_kills")}
    incidents = slicers.candidates(star.incidents).withColumns(measures)
    yearly = slicers.aggregate(
        incidents, ["calendar_year"], dict.fromkeys(measures, F.sum)
    )
    return yearly.withColumnRenamed("calendar_year", "year")


def compute_attack_mix(star: StarSchema, slicers: Slicers) -> DataFrame:
    """Count each selection's incidents by attack type, across all attack type slots."""
    incidents = slicers.candidates(star.incidents).withColumn("count", lit(1))
    combinations = slicers.aggregate(incidents, ATTACK_TYPES.slot_ids, {"count": F.sum})
    n_selected = F.sum("n_as_first").over(Window.partitionBy("selection_id"))
    return (
        facts.explode_attack_slots(combinations, ["selection_id", "count"])
        .groupBy("selection_id", "attack_type_id")
        .agg(
            F.sum("count").alias("n_incidents"),
            F.sum(when(col("slot") == 1, col("count")).otherwise(0)).alias(
                "n_as_first"
            ),
        )
        .withColumn("pct_of_incidents", col("n_incidents") * 100.0 / n_selected)
    )


def compute_weapon_mix(star: StarSchema, slicers: Slicers) -> DataFrame:
    """Count each selection's weapon bridge rows by weapon type and subtype.

    The bridge has no incident key, so only the city and weapon slicers apply to it.
    """
    bridge = facts.build_weapon_bridge(star.incidents, "city", details=()).withColumn(
        "n_uses", lit(1)
    )
    slicer_columns = {"cities": "city", "weapon_types": "weap_type_id"}
    return slicers.aggregate(
        bridge, ["weap_type_id", "weap_subtype_id"], {"n_uses": F.sum}, slicer_columns
    )
