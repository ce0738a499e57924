"""Sketch-based queries, run end to end on a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.sketches import estimates
from tallyloom.sources.raw import read_source, read_sources
from tallyloom.sources.warehouse import Warehouse


def monthly_visitors(spark: SparkSession, sources: str) -> DataFrame:
    """Write daily sketches per host and estimate monthly visitors from them, since distinct counts are not additive."""
    sketches = estimates.build_visitor_sketches(
        read_source(spark, sources, "web_events")
    )
    return estimates.estimate_monthly_visitors(
        Warehouse.scratch(spark).write(estimates.VISITOR_SKETCHES, sketches)
    )


def rolling_visitors(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate weekly and monthly active users for every host and day with a signed-in visitor."""
    signed_in_events = read_source(spark, sources, "web_events").filter(
        "user_id IS NOT NULL"
    )
    return estimates.estimate_rolling_visitors(
        estimates.build_visitor_sketches(signed_in_events)
    )


def audience_overlap(
    spark: SparkSession, sources: str, max_hosts: int = 20
) -> DataFrame:
    """Estimate the number of shared visitors for each pair of the busiest hosts."""
    return estimates.estimate_audience_overlap(
        read_source(spark, sources, "web_events"), max_hosts
    )


def points_quantiles(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate the median and upper percentiles of points per game, by season and team."""
    return estimates.estimate_points_quantiles(
        *read_sources(spark, sources, "game_details", "games")
    )


def heavy_keys(spark: SparkSession, sources: str) -> DataFrame:
    """Return the users, devices and hosts that dominate traffic, such as crawlers, with estimated event counts."""
    return estimates.find_heavy_hitters(
        read_source(spark, sources, "web_events"), ["user_id", "device_id", "host"]
    )
