"""Run the graph jobs and analyses end to end on a source directory, writing tables to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.graph import jobs, model, reports, teammates
from tallyloom.plans.periods import LAST_GAME_SEASON
from tallyloom.sources.raw import read_source, read_sources
from tallyloom.sources.scratch import create_scratch_folder
from tallyloom.sources.warehouse import Warehouse


def _read_game_details(spark: SparkSession, sources: str) -> DataFrame:
    return read_source(spark, sources, "game_details")


def game_vertices_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return one vertex per game, with its score and winner."""
    return jobs.load_graph_part(Warehouse.scratch(spark), sources, "game_vertices")


def player_vertices_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return one vertex per player, with name, career totals and teams."""
    return jobs.load_graph_part(Warehouse.scratch(spark), sources, "player_vertices")


def team_vertices_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return one vertex per team, with its attributes."""
    return jobs.load_graph_part(Warehouse.scratch(spark), sources, "team_vertices")


def player_edges_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return the teammate and opponent edges between players, with game and point totals."""
    return jobs.load_graph_part(Warehouse.scratch(spark), sources, "player_edges")


def plays_in_edges_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return the edges from players to the games they are listed in."""
    return jobs.load_graph_part(Warehouse.scratch(spark), sources, "plays_in_edges")


def plays_on_edges_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return the edges from players to the teams they were listed for."""
    return jobs.load_graph_part(Warehouse.scratch(spark), sources, "plays_on_edges")


def build(spark: SparkSession, sources: str) -> DataFrame:
    """Run a full graph load and return the row count for each vertex and edge type."""
    return jobs.build_graph(spark, sources, create_scratch_folder(spark, "warehouse"))


def player_edges_merge(
    spark: SparkSession, sources: str, season: int = LAST_GAME_SEASON
) -> DataFrame:
    """Load player edges for games outside ``season``, merge that season in, and return the merged totals."""
    warehouse, (details, games) = Warehouse.scratch(spark), read_sources(
        spark, sources, "game_details", "games"
    )
    jobs.load_edges_excluding_season(warehouse, details, games, season)
    return jobs.merge_season(warehouse, details, games, season)


def vertex_type_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Build vertices from the sources and count them by type."""
    details, games, teams = read_sources(
        spark, sources, "game_details", "games", "teams"
    )
    vertices = (
        model.player_vertices(details)
        .union(model.game_vertices(games))
        .union(model.team_vertices(teams))
    )
    return reports.vertex_type_counts(vertices)


def player_pairs(spark: SparkSession, sources: str) -> DataFrame:
    """Return player-to-player edges with their totals and the subject's name and games per point."""
    details = _read_game_details(spark, sources)
    return reports.player_pairs(
        model.player_vertices(details),
        model.player_edges(model.compute_pair_totals(details)),
    )


def max_points(spark: SparkSession, sources: str) -> DataFrame:
    """Return the maximum single-game points per player name, in descending order."""
    details = _read_game_details(spark, sources)
    return reports.max_points(
        model.player_vertices(details), model.plays_in_edges(details)
    )


def top_partners(spark: SparkSession, sources: str, places: int = 3) -> DataFrame:
    """Return each player's most frequent teammates."""
    return teammates.find_top_partners(_read_game_details(spark, sources), places)


def vertex_degrees(spark: SparkSession, sources: str) -> DataFrame:
    """Count each player's neighbours by type: games, teams, teammates, opponents, and players in both roles."""
    return teammates.count_neighbours(_read_game_details(spark, sources))


def teammate_triangles(spark: SparkSession, sources: str) -> DataFrame:
    """Compute triangle counts and local clustering coefficients in the teammate graph."""
    return teammates.triangles(_read_game_details(spark, sources))


def teammate_components(spark: SparkSession, sources: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return teammates.find_connected_components(_read_game_details(spark, sources))


def teammate_distance(
    spark: SparkSession, sources: str, source: int | None = None
) -> DataFrame:
    """Compute each player's shortest-path distance from ``source``, which defaults to the highest-degree player."""
    return teammates.find_shortest_paths(_read_game_details(spark, sources), source)


def player_pagerank(spark: SparkSession, sources: str) -> DataFrame:
    """Players' centrality in the teammate network, weighted by games together."""
    return teammates.compute_centrality(_read_game_details(spark, sources))


def player_communities(spark: SparkSession, sources: str) -> DataFrame:
    """Detect communities in the teammate graph."""
    return teammates.detect_communities(_read_game_details(spark, sources))
