"""Jobs that load and maintain the actor tables in a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallyloom.plans.actors.model import (
    ACTOR_HISTORY,
    ACTORS,
    CAREER_SPEC,
    HISTORY_SPEC,
    active_years,
)
from tallyloom.plans.loaders import HistoryLoader, SnapshotLoader, refresh
from tallyloom.plans.periods import FIRST_YEAR
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import checkpoint, materialize
from tallyloom.sources.warehouse import Warehouse


def actors_loader(
    warehouse: Warehouse, films: DataFrame, first_year: int = FIRST_YEAR
) -> SnapshotLoader:
    """Build the loader for the cumulative ``actors`` table."""
    return SnapshotLoader(
        warehouse, ACTORS, CAREER_SPEC, active_years(films, first_year)
    )


def history_loader(
    warehouse: Warehouse, films: DataFrame, first_year: int = FIRST_YEAR
) -> HistoryLoader:
    """Build the loader for ``actors_history_scd``."""
    return HistoryLoader(
        warehouse,
        ACTOR_HISTORY,
        HISTORY_SPEC,
        actors_loader(warehouse, films, first_year),
    )


def refresh_actors(
    spark: SparkSession,
    sources: str,
    output: str,
    target_year: int,
    backfill_through: int | None = None,
    stop_after: tuple[str, int] | None = None,
    keep_versions: int | None = None,
) -> None:
    """Entry point: load ``actors`` and its history in ``output`` up to ``target_year``, resuming from the last load."""
    loader = history_loader(
        Warehouse(spark, output, keep_versions),
        read_source(spark, sources, "actor_films"),
    )
    refresh([loader.source, loader], target_year, backfill_through, stop_after)


def restate_history(
    warehouse: Warehouse,
    films: DataFrame,
    late_films: DataFrame,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Restate the stored history for late-arriving credits, and return the inserts, updates and deletes.

    ``films`` must contain all credits, including the late ones. Only the actors in ``late_films`` are recomputed. If
    the ``actors`` table exists, it is corrected in the same step, because later years are merged from it.
    """
    affected_ids = materialize(
        late_films.filter(col("film_year") >= first_year).select("actorid").distinct()
    )
    loader = history_loader(
        warehouse, films.join(affected_ids, "actorid", "left_semi"), first_year
    )
    stored = warehouse.read(ACTOR_HISTORY)
    restated = checkpoint(loader.ranges(loader.coverage.last))
    unaffected = stored.join(affected_ids, "actorid", "left_anti")
    warehouse.publish(
        warehouse.stage(ACTOR_HISTORY, unaffected.unionByName(restated)),
        *loader.source.stage_repair()
    )
    return HISTORY_SPEC.changes(
        stored.join(affected_ids, "actorid", "left_semi"), restated
    )


def restate_actors(
    spark: SparkSession, sources: str, output: str, loaded_after: date
) -> DataFrame:
    """Entry point: run ``restate_history`` on ``output`` for credits loaded after the date ``loaded_after``."""
    films = read_source(spark, sources, "actor_films")
    return restate_history(
        Warehouse(spark, output),
        films,
        films.filter(to_date("loaded_at") > loaded_after),
    )
