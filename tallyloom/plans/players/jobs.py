"""Jobs that maintain the player tables in a warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.loaders import HistoryLoader, SnapshotLoader, refresh
from tallyloom.plans.periods import FIRST_SEASON
from tallyloom.plans.players.model import (
    CAREER,
    PLAYER_HISTORY,
    PLAYERS,
    POINTS_THRESHOLDS,
    SCD_SPEC,
    build_season_activity,
)
from tallyloom.sources.raw import read_source
from tallyloom.sources.warehouse import Warehouse


def build_players_loader(
    warehouse: Warehouse,
    seasons: DataFrame,
    first_season: int = FIRST_SEASON,
    floors: Mapping[str, float] = POINTS_THRESHOLDS,
) -> SnapshotLoader:
    """Build the loader for the cumulative ``players`` table."""
    return SnapshotLoader(
        warehouse, PLAYERS, CAREER, build_season_activity(seasons, first_season, floors)
    )


def build_history_loader(
    warehouse: Warehouse,
    seasons: DataFrame,
    first_season: int = FIRST_SEASON,
    floors: Mapping[str, float] = POINTS_THRESHOLDS,
) -> HistoryLoader:
    """Build the loader for ``players_scd``."""
    return HistoryLoader(
        warehouse,
        PLAYER_HISTORY,
        SCD_SPEC,
        build_players_loader(warehouse, seasons, first_season, floors),
    )


def refresh_players(
    spark: SparkSession,
    sources: str,
    output: str,
    target_season: int,
    backfill_through: int | None = None,
    stop_after: tuple[str, int] | None = None,
    keep_versions: int | None = None,
) -> None:
    """Entry point: refresh ``players`` and its history in ``output`` from their last load up to ``target_season``."""
    loader = build_history_loader(
        Warehouse(spark, output, keep_versions),
        read_source(spark, sources, "player_seasons"),
    )
    refresh([loader.source, loader], target_season, backfill_through, stop_after)
