"""Reports built from the graph's vertices, edges and their JSON properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, when

from tallyloom.plans.graph.model import parse_properties


def _get_subject_players(vertices: DataFrame, schema: str) -> DataFrame:
    players = vertices.filter("type = 'player'").select(
        col("identifier").alias("subject_identifier"), "properties"
    )
    return parse_properties(players, schema)


def vertex_type_counts(vertices: DataFrame) -> DataFrame:
    """Count vertices by type."""
    return vertices.groupBy("type").agg(count("*").alias("vertices"))


def player_pairs(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return player-to-player edges with the subject's name and games per point, treating zero points as 1."""
    points = col("total_points")
    subjects = _get_subject_players(
        vertices, "player_name STRING, number_of_games BIGINT, total_points BIGINT"
    ).withColumn(
        "games_per_point",
        col("number_of_games") / when(points == 0, 1).otherwise(points),
    )
    player_edges = edges.filter("subject_type = 'player' AND object_type = 'player'")
    totals = parse_properties(player_edges, "subject_points STRING, num_games STRING")
    return totals.join(subjects, "subject_identifier").select(
        "subject_identifier",
        "player_name",
        "object_identifier",
        "edge_type",
        "games_per_point",
        "subject_points",
        "num_games",
    )


def max_points(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum single-game points per player name, in descending order with nulls first.

    Players with the same name are grouped into one row.
    """
    scores = parse_properties(edges.filter("edge_type = 'plays_in'"), "pts INT")
    return (
        scores.groupBy("subject_identifier")
        .agg(F.max("pts").alias("pts"))
        .join(
            _get_subject_players(vertices, "player_name STRING"), "subject_identifier"
        )
        .groupBy("player_name")
        .agg(F.max("pts").alias("max_points"))
        .orderBy(desc_nulls_first("max_points"))
    )
