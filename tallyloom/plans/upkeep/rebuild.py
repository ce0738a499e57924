"""Full rebuild of all eleven modelled tables from the raw sources."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import periods
from tallyloom.plans.actors import jobs as actor_jobs
from tallyloom.plans.games.jobs import stage_fact
from tallyloom.plans.games.model import GAME_FACT
from tallyloom.plans.graph.jobs import build_graph_steps
from tallyloom.plans.hosts import jobs as host_jobs
from tallyloom.plans.hosts.model import HOST_ACTIVITY_REDUCED
from tallyloom.plans.loaders import Loader
from tallyloom.plans.players import jobs as player_jobs
from tallyloom.plans.steps import Step, run_pending_steps
from tallyloom.plans.upkeep.catalog import count_table_rows
from tallyloom.plans.upkeep.purge import exclude_purged_users
from tallyloom.plans.users import jobs as user_jobs
from tallyloom.plans.users.model import USER_DEVICE_DAYS
from tallyloom.sources.raw import read_sources
from tallyloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Horizon:
    """Backfill bounds for the snapshot and history tables. All other tables load their sources in full."""

    last_year: int = periods.LAST_YEAR
    last_season: int = periods.LAST_SEASON
    first_day: date = periods.FIRST_DAY
    last_day: date = periods.LAST_DAY
    first_device_day: date = periods.FIRST_DEVICE_DAY
    last_device_day: date = periods.LAST_DEVICE_DAY


def plan_rebuild_phases(
    warehouse: Warehouse, sources: str, horizon: Horizon
) -> list[dict[str, Step]]:
    """Return the rebuild phases in dependency order. Each reads only raw sources and tables from earlier phases."""
    films, seasons, events, devices, details, games = read_sources(
        warehouse.spark,
        sources,
        "actor_films",
        "player_seasons",
        "web_events",
        "devices",
        "game_details",
        "games",
    )
    events = exclude_purged_users(warehouse, events)

    def build_backfill_step(loader: Loader, through: int | date) -> dict[str, Step]:
        return {loader.table.name: lambda: [loader.stage_backfill(through, {})]}

    base_steps = {
        # All of an actor's credits end up in one row, so the yearly and career aggregations can share one shuffle.
        **build_backfill_step(
            actor_jobs.actors_loader(warehouse, films.repartition("actorid")),
            horizon.last_year,
        ),
        **build_backfill_step(
            player_jobs.build_players_loader(warehouse, seasons), horizon.last_season
        ),
        **build_backfill_step(
            host_jobs.lists_loader(warehouse, events, horizon.first_day),
            horizon.last_day,
        ),
        HOST_ACTIVITY_REDUCED.name: lambda: [host_jobs.stage_arrays(warehouse, events)],
        USER_DEVICE_DAYS.name: lambda: [
            user_jobs.stage_device_days(warehouse, events, devices)
        ],
        GAME_FACT.name: lambda: stage_fact(warehouse, details, games),
        **build_graph_steps(
            warehouse, sources, ["player_vertices", "game_vertices", "team_vertices"]
        ),
    }
    dependent_steps = {
        **build_graph_steps(warehouse, sources, ["player_edges", "plays_in_edges"]),
        **build_backfill_step(
            actor_jobs.history_loader(warehouse, films), horizon.last_year
        ),
        **build_backfill_step(
            player_jobs.build_history_loader(warehouse, seasons), horizon.last_season
        ),
        **build_backfill_step(
            user_jobs.build_lists_from_days_loader(warehouse, horizon.first_device_day),
            horizon.last_device_day,
        ),
    }
    return [base_steps, dependent_steps]


def rebuild_warehouse(
    spark: SparkSession,
    sources: str,
    output: str,
    run: str = "initial",
    horizon: Horizon | None = None,
) -> DataFrame:
    """Entry point: rebuild, validate and publish every table in ``output``, and return their row counts.

    Reusing the ID of an interrupted ``run`` resumes it; a new ID rebuilds every table.
    """
    warehouse = Warehouse(spark, output)
    for steps in plan_rebuild_phases(warehouse, sources, horizon or Horizon()):
        run_pending_steps(warehouse, run, steps)
    return count_table_rows(warehouse)
