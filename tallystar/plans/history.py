"""Report version history (SCD Type 2) and the point-in-time totals derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallystar.functions.dates import to_utc_date
from tallystar.functions.incidents import is_delete, has_country_and_region
from tallystar.operators.ordering import with_position_and_lead
from tallystar.plans.cleaning import REPORT_KEY, add_date_and_report_key

HISTORY_COLUMNS = ("country_id", "group_name", "n_kills")


def build_version_history(
    reports: DataFrame, changes: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """Return every report version with its validity interval. Version 0 is the initial import."""
    deleted = is_delete().alias("deleted")
    deduplicated = changes.select(
        "src_row_id", "change_id", "changed_at", deleted, *columns
    ).distinct()
    ordered = with_position_and_lead(
        deduplicated, ["src_row_id"], ["changed_at", "change_id"], "changed_at"
    )
    revisions = ordered.withColumnsRenamed(
        {"position": "version", "changed_at": "valid_from", "next": "valid_to"}
    )
    first_changes = changes.groupBy("src_row_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    imported = reports.selectExpr(
        "src_row_id", "0 AS version", "false AS deleted", *columns
    )
    imported = imported.join(first_changes, "src_row_id", "left")
    return revisions.unionByName(imported, allowMissingColumns=True).selectExpr(
        "src_row_id",
        "int(version) AS version",
        "change_id",
        "valid_from",
        "valid_to",
        "deleted",
        "valid_to IS NULL AND NOT deleted AS is_current",
        *columns,
    )


def compute_revised_totals(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each country's totals as a build would have reported them at the end of each UTC day.

    Returns a row for the initial import, with a null ``day``, and one for every day on which the
    totals changed. All days are computed in a single pass: an incident is counted while at least
    one valid version of any report describes it. Null death counts are treated as 0.
    """
    incident_columns = [REPORT_KEY, "country_id", "n_kills"]

    def add_report_key(df):
        return add_date_and_report_key(df).withColumn(
            REPORT_KEY, when(has_country_and_region(), col(REPORT_KEY))
        )

    versions = build_version_history(
        add_report_key(reports), add_report_key(changes), incident_columns
    )
    version_deltas = (
        versions.filter(col(REPORT_KEY).isNotNull() & ~col("deleted"))
        .selectExpr(
            *incident_columns, "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)"
        )
        .filter("moment IS NOT NULL OR step = 1")
        .groupBy(*incident_columns, to_utc_date(col("moment")).alias("day"))
        .agg(F.sum("step").alias("step"))
    )
    n_versions = F.sum("step").over(Window.partitionBy(REPORT_KEY).orderBy("day"))
    incident_delta = (n_versions > 0).cast("int") - (n_versions > col("step")).cast(
        "int"
    )
    cumulative_window = Window.partitionBy("country_id").orderBy("day")
    return (
        version_deltas.withColumn("appeared", incident_delta)
        .groupBy("country_id", "day")
        .agg(
            F.sum("appeared").alias("incidents_change"),
            F.sum(expr("bigint(appeared) * coalesce(n_kills, 0)")).alias(
                "deaths_change"
            ),
        )
        .filter("incidents_change != 0 OR deaths_change != 0")
        .withColumn("n_incidents", F.sum("incidents_change").over(cumulative_window))
        .withColumn("n_deaths", F.sum("deaths_change").over(cumulative_window))
    )
