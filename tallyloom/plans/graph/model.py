"""Property graph model: vertex and edge tables with properties stored as compact JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    from_json,
    isnotnull,
    lit,
    sort_array,
    when,
)

from tallyloom.functions.json_text import json_object, integer_json_object
from tallyloom.operators.dedupe import deduplicate_by_key
from tallyloom.operators.pairs import meetings
from tallyloom.plans.games.model import (
    deduplicate_headers,
    deduplicate_lines,
    line_points,
)
from tallyloom.sources.warehouse import Table

VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")
PLAYER_EDGE_TYPES = ("plays_against", "shares_team")

# Properties of player-to-player and player-to-team edges. All are additive across games.
PAIR_TOTALS = ("num_games", "subject_points", "object_points")
PLAYER_TEAM_TOTALS = ("num_games", "total_points")

VERTICES = Table(
    "vertices",
    "identifier STRING, type STRING, properties STRING",
    key=("identifier", "type"),
    domains={"type": VERTEX_TYPES},
    partition="type",
)
EDGES = Table(
    "edges",
    """subject_identifier STRING, subject_type STRING, object_identifier STRING, object_type STRING, edge_type STRING,
    properties STRING""",
    key=(
        "subject_identifier",
        "subject_type",
        "object_identifier",
        "object_type",
        "edge_type",
    ),
    domains={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
    partition="edge_type",
)
# Tracks the games already included in player-to-player edges so that merges don't double-count them.
COUNTED_GAMES = Table("edges_counted_games", "game_id BIGINT")


def parse_properties(df: DataFrame, schema: str) -> DataFrame:
    """Replace the JSON ``properties`` of vertices or edges with one column per field of the DDL ``schema``."""
    parsed = df.withColumn("properties", from_json("properties", schema))
    return parsed.select("*", "properties.*").drop("properties")


def _build_vertices(
    df: DataFrame, vertex_type: str, *properties: Column | str
) -> DataFrame:
    identifier = col(f"{vertex_type}_id").cast("string")
    return df.select(identifier, lit(vertex_type), json_object(*properties)).toDF(
        *VERTICES.schema.names
    )


def _build_edges(
    df: DataFrame,
    subject_col: str,
    object_col: str,
    object_type: str,
    edge_type: Column,
    properties: Column,
) -> DataFrame:
    endpoints = (
        col(subject_col).cast("string"),
        lit("player"),
        col(object_col).cast("string"),
        lit(object_type),
    )
    return df.select(*endpoints, edge_type, properties).toDF(*EDGES.schema.names)


def game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game, with its score and winner. The visitor wins unless ``home_team_wins`` is 1."""
    winner = when(col("home_team_wins") == 1, col("home_team_id")).otherwise(
        col("visitor_team_id")
    )
    return _build_vertices(
        deduplicate_headers(games),
        "game",
        "pts_home",
        "pts_away",
        winner.alias("winning_team"),
    )


def player_vertices(details: DataFrame) -> DataFrame:
    """Build one vertex per player, with name, career totals and teams.

    Every row of ``details`` is counted, including duplicates; deduplicate first to count each game once.
    """
    return _build_player_vertices(_aggregate_player_team_stats(details))


def merge_player_vertices(vertices: DataFrame, details: DataFrame) -> DataFrame:
    """Merge ``details`` into the stored ``vertices``, returning vertices only for the players in ``details``."""
    existing_stats = parse_player_vertices(vertices).join(
        details, "player_id", "left_semi"
    )
    return _build_player_vertices(
        existing_stats.unionByName(_aggregate_player_team_stats(details))
    )


def parse_player_vertices(vertices: DataFrame) -> DataFrame:
    """Parse the ID and properties of each player vertex into columns."""
    players = vertices.filter("type = 'player'").selectExpr(
        "bigint(identifier) AS player_id", "properties"
    )
    schema = "player_name STRING, number_of_games BIGINT, total_points BIGINT, teams ARRAY<BIGINT>"
    return parse_properties(players, schema)


def _aggregate_player_team_stats(details: DataFrame) -> DataFrame:
    """Aggregate games and points per player and team, as partial career totals."""
    totals = details.groupBy("player_id", "team_id").agg(
        F.max("player_name").alias("player_name"),
        count("*").alias("number_of_games"),
        F.sum("pts").alias("total_points"),
    )
    return totals.withColumn("teams", array("team_id")).drop("team_id")


def _build_player_vertices(partial_totals: DataFrame) -> DataFrame:
    career_totals = partial_totals.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.sum("number_of_games").alias("number_of_games"),
        F.sum("total_points").alias("total_points"),
        sort_array(array_distinct(flatten(collect_list("teams")))).alias("teams"),
    )
    return _build_vertices(
        career_totals,
        "player",
        "player_name",
        "number_of_games",
        "total_points",
        "teams",
    )


def team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per team, resolving duplicates by sorting all columns descending and keeping the first row."""
    unique_teams = deduplicate_by_key(teams, ["team_id"]).withColumnRenamed(
        "yearfounded", "year_founded"
    )
    return _build_vertices(
        unique_teams,
        "team",
        "abbreviation",
        "nickname",
        "city",
        "arena",
        "year_founded",
    )


def plays_in_edges(details: DataFrame) -> DataFrame:
    """Build an edge from each player to each game they are listed in, with position, points and team."""
    player_games = deduplicate_lines(
        details, ["game_id", "player_id"], through="start_position", in_place=True
    )
    properties = json_object("start_position", "pts", "team_id", "team_abbreviation")
    return _build_edges(
        player_games, "player_id", "game_id", "game", lit("plays_in"), properties
    )


def plays_on_edges(details: DataFrame) -> DataFrame:
    """Build an edge from each player to each team they were listed for, with their games and points for that team."""
    aggregations = count("*").alias("num_games"), F.sum("pts").alias("total_points")
    player_team_totals = (
        line_points(details).groupBy("player_id", "team_id").agg(*aggregations)
    )
    properties = integer_json_object(*PLAYER_TEAM_TOTALS)
    return _build_edges(
        player_team_totals, "player_id", "team_id", "team", lit("plays_on"), properties
    )


def compute_pair_totals(details: DataFrame, distinct_names: bool = True) -> DataFrame:
    """Aggregate games and points for each pair of teammates or opponents. The higher player ID is the subject.

    Players are teammates if their rows have the same non-null team abbreviation. With ``distinct_names``, rows are
    paired only if both names are non-null and differ, which avoids self-pairs for a player recorded under two IDs.
    """

    def deduplicate_player_games(df: DataFrame) -> DataFrame:
        return deduplicate_lines(
            df, ["game_id", "player_id"], through="player_name"
        ).drop("team_id")

    pairs = meetings(details, ["game_id"], "player_id", deduplicate_player_games)
    if distinct_names:
        pairs = pairs.filter("high.player_name <> low.player_name")
    totals = pairs.groupBy(
        col("high.player_id").alias("subject_id"),
        col("low.player_id").alias("object_id"),
        expr("(high.team_abbreviation = low.team_abbreviation) IS TRUE").alias(
            "same_team"
        ),
    ).agg(
        count("*").alias("num_games"),
        F.sum("high.pts").alias("subject_points"),
        F.sum("low.pts").alias("object_points"),
    )
    edge_type = when(col("same_team"), "shares_team").otherwise("plays_against")
    return totals.select(
        "subject_id", "object_id", edge_type.alias("edge_type"), *PAIR_TOTALS
    )


def player_edges(totals: DataFrame) -> DataFrame:
    """Build player-to-player edges from pair totals."""
    return _build_edges(
        totals,
        "subject_id",
        "object_id",
        "player",
        col("edge_type"),
        integer_json_object(*PAIR_TOTALS),
    )


def parse_pair_totals(edges: DataFrame) -> DataFrame:
    """Parse player-to-player edges back into pair totals."""
    parsed = parse_properties(
        edges, ", ".join(f"{measure} BIGINT" for measure in PAIR_TOTALS)
    )
    ids = (
        col(f"{endpoint}_identifier").cast("bigint").alias(f"{endpoint}_id")
        for endpoint in ("subject", "object")
    )
    return parsed.select(*ids, "edge_type", *PAIR_TOTALS)


def merge_edge_totals(
    existing_edges: DataFrame, new_edges: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Upsert ``new_edges`` into ``existing_edges``, summing ``measures`` where the edge keys match.

    ``measures`` must list every edge property. JSON is parsed only for matched edges.
    """
    join_inputs = (
        edges.withColumnRenamed("properties", name)
        for edges, name in ((existing_edges, "old"), (new_edges, "new"))
    )
    joined = DataFrame.join(*join_inputs, list(EDGES.key), "full")
    is_matched = isnotnull("old") & isnotnull("new")
    schema = ", ".join(f"{measure} BIGINT" for measure in measures)
    parsed = joined.withColumns(
        {
            f"{side}_totals": when(is_matched, from_json(side, schema))
            for side in ("old", "new")
        }
    )

    def sum_measure(measure: str) -> Column:
        old = col("old_totals")[measure]
        new = col("new_totals")[measure]
        return coalesce(old + new, old, new)

    properties = when(is_matched, integer_json_object(*measures)).otherwise(
        coalesce("old", "new")
    )
    merged = parsed.withColumns({measure: sum_measure(measure) for measure in measures})
    return merged.select(*EDGES.key, properties.alias("properties"))
