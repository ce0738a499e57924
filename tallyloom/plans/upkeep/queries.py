"""Cross-domain maintenance jobs, run end to end against a scratch warehouse."""

from datetime import date
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.concurrency import map_concurrently
from tallyloom.functions.event_time import is_late
from tallyloom.plans.graph.jobs import get_season_games
from tallyloom.plans.graph.model import VERTICES
from tallyloom.plans.hosts import jobs as host_jobs
from tallyloom.plans.hosts.model import (
    HOST_ARRAYS,
    HOST_CUMULATED,
    daily_metrics_to_events,
)
from tallyloom.plans.loaders import refresh, shift_period
from tallyloom.plans.periods import (
    FIRST_DAY,
    LAST_DAY,
    LAST_DEVICE_DAY,
    LAST_GAME_SEASON,
)
from tallyloom.plans.upkeep.daily import (
    build_activity_loaders,
    build_daily_summary,
    refresh_activity,
    repair_activity,
)
from tallyloom.plans.upkeep.purge import purge_users
from tallyloom.plans.upkeep.rebuild import rebuild_warehouse
from tallyloom.plans.upkeep.season import add_season, load_games, build_player_summary
from tallyloom.plans.upkeep.stored_reports import write_reports
from tallyloom.plans.users import jobs as user_jobs
from tallyloom.sources.raw import read_sources
from tallyloom.sources.scratch import materialize, create_scratch_folder
from tallyloom.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession, sources: str, target_day: date = LAST_DAY, days: int = 3
) -> DataFrame:
    """Backfill the activity tables, then load ``days`` days incrementally, stopping between two writes and resuming.

    Returns a daily summary of the stored tables.
    """
    warehouse = Warehouse.scratch(spark)
    job_args = (
        spark,
        sources,
        warehouse.folder.path,
        target_day,
        shift_period(target_day, -days),
    )
    refresh_activity(
        *job_args, stop_after=(HOST_CUMULATED.name, shift_period(target_day, -1))
    )
    refresh_activity(*job_args)
    return build_daily_summary(warehouse, FIRST_DAY, target_day)


def late_repair(
    spark: SparkSession, sources: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Load the activity tables from on-time events, then merge late events into all of them in a single commit.

    Returns a daily summary of the repaired tables.
    """
    warehouse, (events, devices) = Warehouse.scratch(spark), read_sources(
        spark, sources, "web_events", "devices"
    )
    refresh(
        build_activity_loaders(warehouse, events.filter(~is_late()), devices),
        last_day,
        last_day,
    )
    repair_activity(spark, sources, warehouse.folder.path)
    return build_daily_summary(warehouse, FIRST_DAY, last_day)


def rebuild(spark: SparkSession, sources: str) -> DataFrame:
    """Rebuild and validate all eleven modelled tables, and return their row counts."""
    return rebuild_warehouse(spark, sources, create_scratch_folder(spark, "warehouse"))


def season_refresh(
    spark: SparkSession, sources: str, season: int = LAST_GAME_SEASON
) -> DataFrame:
    """Load the fact and graph tables without ``season``, then add it, stopping before the edge write and resuming.

    Returns a per-player summary of the refreshed tables.
    """
    warehouse = Warehouse.scratch(spark)
    details, games, teams = read_sources(
        spark, sources, "game_details", "games", "teams"
    )
    game_ids = materialize(get_season_games(games, season))
    load_games(
        warehouse,
        *(df.join(game_ids, "game_id", "left_anti") for df in (details, games)),
        teams
    )
    previous_vertices = warehouse.read(VERTICES)
    job_args = (spark, sources, warehouse.folder.path, season)
    add_season(*job_args, stop_after=VERTICES.name)
    add_season(*job_args)
    return build_player_summary(warehouse, previous_vertices)


def report_totals(spark: SparkSession, sources: str) -> DataFrame:
    """Load the fact and graph tables, write three reports from those tables only, and return their control totals."""
    warehouse = Warehouse.scratch(spark)
    load_games(
        warehouse, *read_sources(spark, sources, "game_details", "games", "teams")
    )
    report_names = ["vertex_types", "player_pairs", "fact_with_teams"]
    return write_reports(
        spark,
        warehouse.folder.path,
        report_names,
        create_scratch_folder(spark, "reports"),
        sources,
    )


def crawler_purge(spark: SparkSession, sources: str, marker: str = "Bot") -> DataFrame:
    """Load the activity tables, purge users of any browser whose name contains ``marker``, and count the changes."""
    warehouse, (events, devices) = Warehouse.scratch(spark), read_sources(
        spark, sources, "web_events", "devices"
    )

    def load_hosts() -> None:
        daily_metrics = HOST_ARRAYS.to_daily(
            host_jobs.rebuild_arrays(warehouse, events)
        )
        host_jobs.lists_loader(
            warehouse, daily_metrics_to_events(daily_metrics)
        ).backfill(LAST_DAY)

    load_tasks = [
        lambda: user_jobs.load_device_days(warehouse, events, devices),
        load_hosts,
    ]
    map_concurrently(spark, call, load_tasks)
    user_jobs.build_lists_from_days_loader(warehouse).backfill(LAST_DEVICE_DAY)
    crawler_devices = devices.filter(col("browser_type").contains(marker))
    return purge_users(
        spark,
        sources,
        warehouse.folder.path,
        events.join(crawler_devices, "device_id", "left_semi"),
    )
