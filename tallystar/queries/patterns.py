"""Jobs that detect patterns across multiple incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans import patterns
from tallystar.queries.inputs import load_incidents


def group_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each known group's incidents into campaigns, splitting at gaps over 30 days."""
    return patterns.find_campaigns(load_incidents(spark, data_dir))


def link_related_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of similar incidents within a day and 5 km, which exact deduplication misses."""
    return patterns.find_related_incidents(load_incidents(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with high incident counts into hotspot areas."""
    return patterns.find_hotspots(load_incidents(spark, data_dir))


def group_place_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known group's centrality in the graph of groups and shared cities."""
    return patterns.compute_group_centrality(load_incidents(spark, data_dir))
