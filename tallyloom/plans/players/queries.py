"""Player jobs and reports, run end to end on a source directory. Tables are written to a scratch warehouse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.plans.periods import FIRST_SEASON, LAST_SEASON
from tallyloom.plans.players import jobs, model, reports
from tallyloom.sources.raw import read_source
from tallyloom.sources.warehouse import Warehouse

REPORT_SEASONS = (2001, LAST_SEASON)


def _read_seasons(spark: SparkSession, sources: str) -> DataFrame:
    return read_source(spark, sources, "player_seasons")


def _build_snapshots(
    seasons: DataFrame, at: Sequence[int], name: str | None
) -> DataFrame:
    activity = model.build_season_activity(
        seasons if name is None else seasons.filter(col("player_name") == name)
    )
    return reduce(
        DataFrame.unionByName,
        (model.CAREER.snapshot(activity, season) for season in at),
    )


def cumulative_backfill(
    spark: SparkSession, sources: str, through: int = LAST_SEASON
) -> DataFrame:
    """Backfill and return ``players``: cumulative statistics, scoring class and recency per player and season."""
    return jobs.build_players_loader(
        Warehouse.scratch(spark), _read_seasons(spark, sources)
    ).backfill(through)


def cumulative_increment(
    spark: SparkSession, sources: str, season: int = LAST_SEASON
) -> DataFrame:
    """Seed the previous season's snapshot, load ``season`` incrementally, and return the new snapshot."""
    loader = jobs.build_players_loader(
        Warehouse.scratch(spark), _read_seasons(spark, sources)
    )
    loader.seed(season - 1)
    return loader.advance(season)


def history_backfill(
    spark: SparkSession, sources: str, through: int = LAST_SEASON - 2
) -> DataFrame:
    """Backfill and return the SCD Type 2 history: one row per period of unchanged scoring class and active status."""
    return jobs.build_history_loader(
        Warehouse.scratch(spark), _read_seasons(spark, sources)
    ).backfill(through)


def history_increment(
    spark: SparkSession, sources: str, season: int = LAST_SEASON - 1
) -> DataFrame:
    """Write the history as of the previous season, merge the ``season`` snapshot into it, and return the result."""
    return jobs.build_history_loader(
        Warehouse.scratch(spark), _read_seasons(spark, sources)
    ).merge_afresh(season)


def yearly_refresh(
    spark: SparkSession,
    sources: str,
    target_season: int = LAST_SEASON,
    seasons: int = 2,
) -> DataFrame:
    """Backfill, then load the last ``seasons`` seasons incrementally, stopping between two writes and resuming.

    Returns the stored snapshots since the backfill, each joined to its SCD Type 2 validity range.
    """
    warehouse = Warehouse.scratch(spark)
    backfill_through = target_season - seasons
    job_args = (spark, sources, warehouse.folder.path, target_season, backfill_through)
    jobs.refresh_players(*job_args, stop_after=(model.PLAYERS.name, target_season - 1))
    jobs.refresh_players(*job_args)
    return (
        jobs.build_history_loader(warehouse, _read_seasons(spark, sources))
        .snapshots_in_ranges(backfill_through)
        .drop(*model.ATTRIBUTES)
    )


def scoring_streaks(
    spark: SparkSession, sources: str, through: int = LAST_SEASON
) -> DataFrame:
    """Return each player's streaks of consecutive seasons in the same scoring class."""
    return reports.compute_scoring_streaks(
        _read_seasons(spark, sources).filter(col("season") >= FIRST_SEASON), through
    )


def status_changes(
    spark: SparkSession, sources: str, through: int = LAST_SEASON
) -> DataFrame:
    """Classify each player as new, continuing, retired, returned or still retired in each season."""
    return reports.compute_status_changes(
        _read_seasons(spark, sources).filter(col("season") >= FIRST_SEASON), through
    )


def career_growth(
    spark: SparkSession,
    sources: str,
    at: Sequence[int] = REPORT_SEASONS,
    name: str | None = None,
) -> DataFrame:
    """Return the ratio of latest to first season points as of each season in ``at``, optionally for one ``name``."""
    return reports.compute_career_growth(
        _build_snapshots(_read_seasons(spark, sources), at, name)
    )


def unnest_seasons(
    spark: SparkSession,
    sources: str,
    at: Sequence[int] = REPORT_SEASONS,
    name: str | None = None,
) -> DataFrame:
    """Explode ``season_stats`` into rows as of each season in ``at``, optionally for one ``name``."""
    return reports.unnest_seasons(
        _build_snapshots(_read_seasons(spark, sources), at, name)
    )


def season_coverage(
    spark: SparkSession,
    sources: str,
    expected: range = range(FIRST_SEASON, LAST_SEASON),
) -> DataFrame:
    """Report the source data available to a backfill per season, along with the earliest source season."""
    return reports.compute_season_coverage(_read_seasons(spark, sources), expected)
