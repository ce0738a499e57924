"""Schemas and readers for the seven raw source tables.

Source data is assumed to be dirty: no table has a unique key, any row may be duplicated, rows with the same key may
conflict, and referential integrity is not guaranteed.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "web_events": """
        user_id BIGINT, device_id BIGINT, host STRING, event_time TIMESTAMP_NTZ, url STRING,
        loaded_at TIMESTAMP_NTZ""",
    "devices": "device_id BIGINT, browser_type STRING",
    "actor_films": """
        actorid STRING, actor STRING, filmid STRING, film STRING, film_year INT, votes FLOAT, rating FLOAT,
        loaded_at TIMESTAMP_NTZ""",
    "player_seasons": """
        player_name STRING, season INT, height STRING, college STRING, country STRING, draft_year STRING,
        draft_number STRING, gp INT, pts FLOAT, reb FLOAT, ast FLOAT""",
    "games": """
        game_id BIGINT, game_date_est DATE, season INT, home_team_id BIGINT, visitor_team_id BIGINT,
        pts_home INT, pts_away INT, home_team_wins INT""",
    "game_details": """
        game_id BIGINT, team_id BIGINT, team_abbreviation STRING, player_id BIGINT, player_name STRING,
        start_position STRING, comment_text STRING, min_text STRING, fgm INT, fga INT, fg3m INT, fg3a INT,
        ftm INT, fta INT, oreb INT, dreb INT, reb INT, ast INT, stl INT, blk INT, turnovers INT, pf INT,
        pts INT, plus_minus INT""",
    "teams": "team_id BIGINT, abbreviation STRING, nickname STRING, city STRING, arena STRING, yearfounded INT",
}


def read_source(spark: SparkSession, sources: str, name: str) -> DataFrame:
    """Read ``<sources>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{sources}/{name}.parquet")


def read_sources(spark: SparkSession, sources: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables from the same directory."""
    return [read_source(spark, sources, name) for name in names]


def stream_source(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive anywhere under ``<landing_dir>/<name>.parquet`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{name}.parquet")
