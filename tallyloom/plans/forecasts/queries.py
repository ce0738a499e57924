"""Queries that train and score each model on a source directory. Forecasts hold out the latest period by default."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.forecasts import careers, games, traffic
from tallyloom.plans.periods import LAST_DAY, LAST_GAME_SEASON, LAST_SEASON, LAST_YEAR
from tallyloom.sources.raw import read_source, read_sources

CUTOFF_DAY = LAST_DAY - timedelta(traffic.DAYS_PER_WEEK)


def actor_ratings(
    spark: SparkSession, sources: str, year: int = LAST_YEAR
) -> DataFrame:
    """Forecast each active actor's mean rating and quality class for ``year``."""
    return careers.forecast_actor_ratings(
        read_source(spark, sources, "actor_films"), year
    )


def player_points(
    spark: SparkSession, sources: str, season: int = LAST_SEASON
) -> DataFrame:
    """Forecast each returning player's points per game for ``season``."""
    return careers.forecast_player_points(
        read_source(spark, sources, "player_seasons"), season
    )


def user_returns(
    spark: SparkSession, sources: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Predict the probability that each existing user is active in the week after ``cutoff``."""
    return traffic.forecast_user_returns(
        read_source(spark, sources, "web_events"), cutoff
    )


def host_hits(
    spark: SparkSession, sources: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Forecast each host's daily hits for the seven days after ``cutoff``."""
    return traffic.forecast_host_hits(read_source(spark, sources, "web_events"), cutoff)


def home_wins(
    spark: SparkSession, sources: str, season: int = LAST_GAME_SEASON
) -> DataFrame:
    """Predict the home win probability for each game in ``season``."""
    return games.home_wins(
        *read_sources(spark, sources, "game_details", "games"), season
    )


def playing_styles(spark: SparkSession, sources: str, styles: int = 4) -> DataFrame:
    """Cluster players into playing styles by their per-game averages, as an alternative to fixed scoring bands."""
    return games.cluster_playing_styles(
        read_source(spark, sources, "game_details"), styles
    )
