"""Data quality reports for a source directory. The loads tolerate these issues; the reports make them visible."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.concurrency import map_concurrently
from tallyloom.functions.box_score import has_any_absence_code, is_playing_time
from tallyloom.functions.json_text import json_array
from tallyloom.operators import quality
from tallyloom.operators.dedupe import deduplicate_by_key
from tallyloom.plans.games.model import GAME_FACT, LINE_KEY, join_headers
from tallyloom.sources.raw import read_source, read_sources

# Expected primary key of each source.
SOURCE_KEYS = {
    "actor_films": ("actorid", "filmid"),
    "player_seasons": ("player_name", "season"),
    "devices": ("device_id", "browser_type"),
    "games": ("game_id",),
    "teams": ("team_id",),
    "game_details": LINE_KEY,
}

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "web_events.device_id": "devices.device_id",
    "game_details.game_id": "games.game_id",
    "games.game_id": "game_details.game_id",
    "game_details.team_id": "teams.team_id",
    "games.home_team_id": "teams.team_id",
    "games.visitor_team_id": "teams.team_id",
}

# Guard, forward and centre.
START_POSITIONS = ("G", "F", "C")


def key_violations(spark: SparkSession, sources: str) -> DataFrame:
    """Find keys that are duplicated or contain a null, checking the source keys and the game fact's declared key."""
    key_checks = {
        name: (read_source(spark, sources, name), key_cols)
        for name, key_cols in SOURCE_KEYS.items()
    }
    details, games = read_sources(spark, sources, "game_details", "games")
    fact_keys = join_headers(
        deduplicate_by_key(details.select(*LINE_KEY), LINE_KEY, in_place=True), games
    )
    key_checks[GAME_FACT.name] = (fact_keys, ("game_date_est", "team_id", "player_id"))

    def audit_table(table_name: str) -> DataFrame:
        df, key_cols = key_checks[table_name]
        label_cols = lit(table_name).alias("table_name"), json_array(*key_cols).alias(
            "key_value"
        )
        return quality.find_key_violations(df, key_cols).select(
            *label_cols, "row_count", "distinct_rows", "has_null"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, audit_table, key_checks)
    )


def domain_violations(spark: SparkSession, sources: str) -> DataFrame:
    """Find values that the fact and graph jobs cannot interpret, with a row count for each."""
    details, games, teams = read_sources(
        spark, sources, "game_details", "games", "teams"
    )
    detail_rules = {
        "start_position": col("start_position").isin(*START_POSITIONS),
        "comment_text": has_any_absence_code(col("comment_text")),
        "min_text": is_playing_time(col("min_text")),
    }
    unknown_teams = quality.find_orphans(
        details, "team_abbreviation", teams, "abbreviation"
    ).select(
        lit("team_abbreviation").alias("column_name"),
        col("value").alias("bad_value"),
        "row_count",
    )
    violations_by_table = {
        "game_details": quality.find_domain_violations(
            details, detail_rules
        ).unionByName(unknown_teams),
        "games": quality.find_domain_violations(
            games, {"home_team_wins": col("home_team_wins").isin(0, 1)}
        ),
    }
    labelled_dfs = (
        df.select(lit(name).alias("table_name"), "*")
        for name, df in violations_by_table.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def orphan_ids(spark: SparkSession, sources: str) -> DataFrame:
    """Find orphaned foreign keys that a load's join would silently drop, or that would leave a dangling graph edge."""
    orphan_dfs = []
    for child_ref, parent_ref in FOREIGN_KEYS.items():
        (table, column), (parent_table, parent_column) = child_ref.split(
            "."
        ), parent_ref.split(".")
        df, parent_df = read_sources(spark, sources, table, parent_table)
        orphans = quality.find_orphans(
            df, column, parent_df, parent_column
        ).withColumnRenamed("value", "missing_id")
        orphan_dfs.append(orphans.select(lit(child_ref).alias("source_column"), "*"))
    return reduce(DataFrame.unionByName, orphan_dfs)
