"""Run each streaming job over a full source directory, replayed in several deliveries with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.raw import read_source
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.actors import ActorHistoryStream
from tallyloom.streaming.games import GameFactStream
from tallyloom.streaming.hosts import DailyMetricsStream, MonthArraysStream
from tallyloom.streaming.replay import replay
from tallyloom.streaming.users import DateListStream, DeviceDaysStream, SessionStream


def host_daily_metrics(spark: SparkSession, sources: str) -> DataFrame:
    """Return hits and exact unique visitors per host and day."""
    return replay(DailyMetricsStream(Warehouse.scratch(spark)), sources)


def host_month_arrays(spark: SparkSession, sources: str) -> DataFrame:
    """Return full-month arrays of hits and unique visitors per host, including late-arriving data."""
    return replay(MonthArraysStream(Warehouse.scratch(spark)), sources)


def user_device_days(spark: SparkSession, sources: str) -> DataFrame:
    """Return activity deduplicated to one row per user, browser and day."""
    job = DeviceDaysStream(
        Warehouse.scratch(spark), read_source(spark, sources, "devices")
    )
    return replay(job, sources).drop("row_num")


def user_date_lists(spark: SparkSession, sources: str) -> DataFrame:
    """Return the active dates, last active date and current streak per user and browser."""
    return replay(
        DateListStream(
            Warehouse.scratch(spark), read_source(spark, sources, "devices")
        ),
        sources,
    )


def user_sessions(spark: SparkSession, sources: str) -> DataFrame:
    """Return sessions per user and host, merging any that are bridged by a late event."""
    return replay(SessionStream(Warehouse.scratch(spark)), sources)


def actor_history(spark: SparkSession, sources: str) -> DataFrame:
    """Return the SCD Type 2 actor history, corrected for late-arriving credits from earlier years."""
    return replay(ActorHistoryStream(Warehouse.scratch(spark)), sources)


def game_fact(spark: SparkSession, sources: str) -> DataFrame:
    """Return the game fact table, built from details and headers that may arrive out of order."""
    return replay(GameFactStream(Warehouse.scratch(spark)), sources)
