"""Forecast next year's monthly incident counts per region.

Each region's daily rate is forecast from its yearly history with Holt's linear trend method. The
smoothing parameters are fitted across all regions: high when changes persist, low when they are
mostly noise. The rate is converted to monthly counts using the number of days in each month and
the region's seasonal factors, which are shrunk to discount random variation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    median,
    month,
    sequence,
    sort_array,
    struct,
    when,
)

from tallystar.functions.dates import CALENDAR_END, calendar_year
from tallystar.models.holdout import ModelResult
from tallystar.sources.scratch import materialize

_DAYS_IN_MONTH_SQL = "day(last_day(make_date(year, month, 1)))"

# A month is an outlier if it exceeds both its yearly and its seasonal baseline by this factor.
_OUTLIER_FACTOR = 4

# Search grid for Holt's smoothing parameters: alpha (level) and beta (trend).
_LEVEL_GAINS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
_TREND_GAINS = [0.0, 0.05, 0.1, 0.2, 0.4, 0.7, 1.0]

_HOLT_SMOOTHING_SQL = """
    aggregate(rates, struct(rates[0] AS expected, 0D AS trend, 0D AS error), (s, rate) -> struct(
        s.expected + s.trend + level_gain * (1 + trend_gain) * (rate - s.expected) AS expected,
        s.trend + level_gain * trend_gain * (rate - s.expected) AS trend,
        s.error + abs(rate - s.expected) AS error)) AS smoothed
"""


def forecast_regions(
    incidents: DataFrame, year: int = CALENDAR_END.year
) -> ModelResult:
    """Forecast each month of ``year`` from earlier years and report it with the actual count.

    The baseline, ``previous``, is a seasonal naive forecast: the same month of the previous year.
    """
    period_cols = [calendar_year().alias("year"), month("date").alias("month")]
    counts = (
        incidents.groupBy("region_id", *period_cols).count().filter(col("year") <= year)
    )
    months = materialize(
        _fill_missing_months(materialize(counts, "months"), year), "months"
    )
    history = _replace_outliers(months.filter(col("year") < year))

    def count_for_year(target_year):
        return F.sum(when(col("year") == target_year, col("count")).otherwise(0))

    forecast = col("next_rate") * col("days") * col("seasonality")
    predictions = (
        months.groupBy("region_id", "month")
        .agg(
            count_for_year(year).alias("actual"),
            count_for_year(year - 1).alias("previous"),
            max_by("days", "year").alias("days"),
        )
        .join(_forecast_daily_rates(history), "region_id")
        .join(_seasonal_factors(history), ["region_id", "month"])
        .select("region_id", "month", "actual", "previous", forecast.alias("forecast"))
    )
    predictions = materialize(predictions, "predictions")
    metrics = predictions.selectExpr(
        "avg(abs(forecast - actual)) AS mean_absolute_error",
        "avg(abs(previous - actual)) AS baseline_mean_absolute_error",
    )
    return ModelResult(predictions, metrics)


def _fill_missing_months(monthly_counts: DataFrame, year: int) -> DataFrame:
    """Zero-fill months from each region's first year through ``year``, if it has prior history."""
    return (
        monthly_counts.filter(col("year") < year)
        .groupBy("region_id")
        .agg(explode(sequence(F.min("year"), lit(year))).alias("year"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(monthly_counts, ["region_id", "year", "month"], "left")
        .fillna({"count": 0})
        .withColumn("days", expr(_DAYS_IN_MONTH_SQL))
    )


def _replace_outliers(history: DataFrame) -> DataFrame:
    """Replace one-off spikes with a typical count so they do not distort trend or seasonality.

    A spike that recurs in the same month of an adjacent year is seasonal and is kept at any size.
    """
    yearly_median = median("count").over(Window.partitionBy("region_id", "year"))
    month_window = Window.partitionBy("region_id", "month").orderBy("year")
    ratio = col("count") / (col("usual") + 2)
    seasonal_ratio = greatest(
        lag(ratio).over(month_window), lead(ratio).over(month_window)
    )
    is_outlier = ratio > _OUTLIER_FACTOR * greatest(seasonal_ratio, lit(1.0))
    typical_count = greatest("usual", seasonal_ratio * (col("usual") + 2))
    adjusted_count = when(is_outlier, typical_count).otherwise(col("count"))
    return history.withColumn("usual", yearly_median).withColumn(
        "count", adjusted_count
    )


def _forecast_daily_rates(history: DataFrame) -> DataFrame:
    """Forecast each region's daily rate using the parameters with the lowest historical error."""
    yearly = history.groupBy("region_id", "year").agg(
        (F.sum("count") / F.sum("days")).alias("rate")
    )
    rates = sort_array(collect_list(struct("year", "rate")))["rate"].alias("rates")
    candidates = (
        yearly.groupBy("region_id")
        .agg(rates)
        .withColumn("level_gain", explode(lit(_LEVEL_GAINS)))
        .withColumn("trend_gain", explode(lit(_TREND_GAINS)))
        .select(
            "region_id",
            struct("level_gain", "trend_gain").alias("gains"),
            expr(_HOLT_SMOOTHING_SQL),
        )
    )
    errors = candidates.groupBy("gains").agg(
        F.round(F.sum("smoothed.error"), 9).alias("error")
    )
    best_gains = errors.agg(F.min(struct("error", "gains"))["gains"]).scalar()
    return candidates.filter(col("gains") == best_gains).selectExpr(
        "region_id", "greatest(smoothed.expected, 0D) AS next_rate"
    )


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute each month's rate relative to its region's overall rate, shrunk towards 1.

    With no seasonality, the chi-squared statistic over twelve months is about 11 (its degrees of
    freedom). The seasonal effect is weighted by the fraction of the statistic above that value.
    """
    region_window = Window.partitionBy("region_id")
    count = col("count")
    expected = col("expected")
    daily_rate = F.sum(count).over(region_window) / F.sum("days").over(region_window)
    chi_squared = F.sum((count - expected) ** 2 / expected).over(region_window)
    weight = 1 - 11 / greatest(chi_squared, lit(11.0))
    return (
        history.groupBy("region_id", "month")
        .agg(F.sum("count").alias("count"), F.sum("days").alias("days"))
        .withColumn("expected", col("days") * daily_rate)
        .select(
            "region_id",
            "month",
            (1 + weight * (count / expected - 1)).alias("seasonality"),
        )
    )
