"""Run the game job and reports end to end on a source directory, writing tables to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.games import jobs, model, reports
from tallyloom.sources.raw import read_source, read_sources
from tallyloom.sources.warehouse import Warehouse


def _read_details_and_games(spark: SparkSession, sources: str) -> list[DataFrame]:
    return read_sources(spark, sources, "game_details", "games")


def fact_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return the fact table: deduplicated details with date, home and absence flags and parsed minutes."""
    return jobs.load_fact(
        Warehouse.scratch(spark), *_read_details_and_games(spark, sources)
    )


def fact_findings(spark: SparkSession, sources: str) -> DataFrame:
    """Return the data quality findings for a fact load: duplicate declared keys and unparseable playing times."""
    details, games = _read_details_and_games(spark, sources)
    return jobs.compute_fact_findings(model.game_fact(details, games), details)


def fact_with_teams(spark: SparkSession, sources: str) -> DataFrame:
    """Enrich the fact table with all team columns. Duplicate team rows fan out the matching fact rows."""
    fact = model.game_fact(*_read_details_and_games(spark, sources))
    return reports.with_teams(fact, read_source(spark, sources, "teams"))


def fact_rollups(spark: SparkSession, sources: str) -> DataFrame:
    """Return fact totals by player and team, by player and season, by team, and overall."""
    return reports.rollups(*_read_details_and_games(spark, sources))


def player_availability(spark: SparkSession, sources: str) -> DataFrame:
    """Return each player's absences by reason, absence rate and minutes played."""
    return reports.availability(*_read_details_and_games(spark, sources))


def top_scorers(spark: SparkSession, sources: str, places: int = 10) -> DataFrame:
    """Return the top scorers for each season."""
    return reports.top_scorers(*_read_details_and_games(spark, sources), places)


def standings(spark: SparkSession, sources: str) -> DataFrame:
    """Return each team's season record, point margin and longest winning streak."""
    return reports.standings(read_source(spark, sources, "games"))


def team_stints(spark: SparkSession, sources: str) -> DataFrame:
    """Return each player's stints of consecutive games with the same team."""
    return reports.team_stints(*_read_details_and_games(spark, sources))


def score_reconciliation(spark: SparkSession, sources: str) -> DataFrame:
    """Return the reported scores that do not match the box-score totals."""
    return reports.find_score_mismatches(*_read_details_and_games(spark, sources))
