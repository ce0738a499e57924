"""The teammate graph: two players share an edge if they were listed for the same team in the same game.

The edge weight is the number of such games. The graph is represented as lineups rather than player pairs. Connected
components, shortest paths and PageRank run on lineups directly; the other analyses first group players with identical
lineups into equivalence classes, and generate pairs only between classes.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.operators.graph.cliques import (
    clique_edges,
    cliques_from_groups,
    cliques_from_sets,
    materialize_cliques,
)
from tallyloom.operators.graph.communities import label_communities
from tallyloom.operators.graph.components import label_components, star_edges
from tallyloom.operators.graph.distance import compute_shortest_paths
from tallyloom.operators.graph.edges import symmetrize_edges, assign_group_ids
from tallyloom.operators.graph.pagerank import pagerank
from tallyloom.operators.graph.triangles import count_triangles
from tallyloom.operators.graph.twins import class_degrees, find_twins, pair_count
from tallyloom.operators.pairs import BLOCK_SIZE, meetings
from tallyloom.operators.partitioning import split_groups
from tallyloom.sources.scratch import materialize

LINEUP_KEY = ("game_id", "team_id")


def _get_distinct_players(details: DataFrame) -> DataFrame:
    return details.select(col("player_id").alias("vertex")).distinct()


def _get_appearances(details: DataFrame) -> DataFrame:
    """Return one row per game and player, with their ``teams``. ``team`` is null unless there is exactly one."""
    appearances = details.groupBy("game_id", "player_id").agg(
        collect_set("team_id").alias("teams")
    )
    return appearances.withColumn("team", when(size("teams") == 1, col("teams")[0]))


def _group_by_pair(pairs: DataFrame) -> GroupedData:
    return pairs.groupBy(
        col("high.player_id").alias("a"), col("low.player_id").alias("b")
    )


def build_teammate_cliques(details: DataFrame) -> DataFrame:
    """Build the teammate graph as weighted cliques.

    Players who are listed for both teams of a game share two lineups but only one game. A negative-weight clique
    of those players offsets the double count.
    """
    is_irregular = (count("*") > BLOCK_SIZE) | (count_distinct("team_id") > 2)
    regular, irregular = split_groups(details, ["game_id"], is_irregular)
    if irregular is None:
        return materialize_cliques(_aggregate_small_lineups(regular))
    return materialize_cliques(
        _aggregate_small_lineups(regular), *_build_lineups_and_overlaps(irregular)
    )


def _aggregate_small_lineups(details: DataFrame) -> DataFrame:
    """Build cliques for small games with at most two teams, merging identical lineups and summing their weights."""
    lineups = col("lineups")
    weighted = transform(
        lineups, lambda lineup: struct(lineup.alias("vertices"), lit(1).alias("weight"))
    )
    overlap = array_intersect(lineups[0], get(lineups, 1)).alias("vertices")
    return cliques_from_sets(
        details.groupBy(*LINEUP_KEY)
        .agg(sort_array(collect_set("player_id")).alias("lineup"))
        .groupBy("game_id")
        .agg(collect_list("lineup").alias("lineups"))
        .select(
            inline(array_append(weighted, struct(overlap, lit(-1).alias("weight"))))
        )
        .filter(size("vertices") > 1)
        .groupBy("vertices")
        .agg(F.sum("weight").alias("weight"))
    )


def _build_lineups_and_overlaps(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return lineup cliques for arbitrary games, and weight corrections for pairs sharing several lineups in a game."""
    appearances = materialize(_get_appearances(details))
    members = appearances.selectExpr(
        "game_id", "explode(teams) AS team_id", "player_id AS vertex"
    )
    multi_team_pairs = meetings(
        appearances.filter(size("teams") > 1), ["game_id"], "player_id"
    )
    overcount = size(array_intersect("high.teams", "low.teams")) - 1
    corrections = _group_by_pair(multi_team_pairs.filter(overcount > 0)).agg(
        (-F.sum(overcount)).alias("weight")
    )
    correction_sets = corrections.select(array("a", "b").alias("vertices"), "weight")
    return cliques_from_groups(members, LINEUP_KEY), cliques_from_sets(correction_sets)


class _EquivalenceClasses:
    """Players grouped by identical lineups. Each class is one vertex, identified by its minimum player id."""

    def __init__(self, details: DataFrame):
        self.players = find_twins(
            details.withColumnRenamed("player_id", "vertex"), LINEUP_KEY
        )
        self.sizes = self.players.filter("vertex = first").select("vertex", "size")
        representatives = self.sizes.select(col("vertex").alias("player_id"))
        self.lines = materialize(
            details.select("player_id", *LINEUP_KEY).join(
                representatives, "player_id", "left_semi"
            )
        )

    def edges(self) -> DataFrame:
        """Return the edges between classes, each with the weight of a single player pair across the two classes."""
        return clique_edges(build_teammate_cliques(self.lines))

    def listings(self) -> DataFrame:
        """Return each class's ``size`` and its per-player counts of distinct games, teams and ``lineups``."""
        lineups = self.lines.distinct().groupBy(col("player_id").alias("vertex"))
        counts = (
            count_distinct(f"{entity}_id").alias(f"num_{entity}s")
            for entity in ("game", "team")
        )
        return lineups.agg(*counts, count("*").alias("lineups")).join(
            self.sizes, "vertex"
        )

    def for_players(self, class_rows: DataFrame) -> DataFrame:
        """Expand class rows to one per ``player_id``. Materializing them first lets Spark split a skewed class."""
        members = self.players.selectExpr("vertex AS player_id", "first AS vertex")
        return members.join(materialize(class_rows), "vertex").drop("vertex")


def find_top_partners(details: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each player's ``top_n`` most frequent teammates, breaking ties by smallest id.

    Members of a class tie, so only the smallest ids of the top classes are candidates. One extra candidate is kept
    because the player may be among them.
    """
    classes = _EquivalenceClasses(details)

    def prune(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
        return (
            df.withColumn("_place", rank)
            .filter(col("_place") <= top_n + 1)
            .drop("_place")
        )

    self_loops = classes.listings().selectExpr(
        "vertex", "vertex AS neighbour", "num_games AS weight"
    )
    top_edges = prune(
        symmetrize_edges(classes.edges()).unionByName(self_loops),
        "vertex",
        desc("weight"),
        "neighbour",
    )
    top_members = prune(classes.players, "first", "vertex").selectExpr(
        "first AS neighbour", "vertex AS partner_id"
    )
    candidate = struct(-col("weight"), "partner_id", col("weight").alias("num_games"))
    by_class = top_edges.join(top_members, "neighbour").groupBy("vertex")
    ranked = classes.for_players(
        by_class.agg(sort_array(collect_list(candidate)).alias("offers"))
    )
    partners = F.slice(
        F.filter("offers", lambda x: x["partner_id"] != col("player_id")), 1, top_n
    )
    exploded = ranked.select("player_id", posexplode(partners).alias("index", "offer"))
    return exploded.selectExpr(
        "player_id", "index + 1 AS place", "offer.partner_id", "offer.num_games"
    )


def count_neighbours(details: DataFrame) -> DataFrame:
    """Count each player's distinct games, teams, teammates, opponents, and players who were both."""
    classes = _EquivalenceClasses(details)
    same_team = col("high.team") == col("low.team")
    relations = _group_by_pair(
        meetings(classes.lines, ["game_id"], "player_id", _get_appearances)
    ).agg(
        bool_or(coalesce(same_team, arrays_overlap("high.teams", "low.teams"))).alias(
            "with"
        ),
        bool_or(coalesce(~same_team, lit(True))).alias("against"),
    )
    inter_class = symmetrize_edges(relations).join(
        classes.sizes.toDF("neighbour", "size"), "neighbour"
    )
    # Members of the same class are also opponents if any game lists them for more than one team.
    intra_class = classes.listings().withColumns(
        {
            "size": col("size") - 1,
            "with": lit(True),
            "against": col("lineups") > col("num_games"),
        }
    )
    roles = {
        "teammates": col("with"),
        "opponents": col("against"),
        "both_roles": col("with") & col("against"),
    }
    counts = (
        inter_class.unionByName(intra_class, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            *(F.max(name).alias(name) for name in ("num_games", "num_teams")),
            *(
                F.sum(when(condition, col("size")).otherwise(0)).alias(name)
                for name, condition in roles.items()
            ),
        )
    )
    return classes.for_players(counts)


def triangles(details: DataFrame) -> DataFrame:
    """Compute each player's degree, triangle count and local clustering coefficient (low for those bridging teams)."""
    classes = _EquivalenceClasses(details)
    return classes.for_players(count_triangles(classes.sizes, classes.edges()))


def find_connected_components(details: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph, each identified by its minimum player id."""
    edges = star_edges(details.withColumnRenamed("player_id", "vertex"), LINEUP_KEY)
    return assign_group_ids(
        label_components(_get_distinct_players(details), edges)
    ).toDF("player_id", "component_id", "component_size")


def detect_communities(details: DataFrame) -> DataFrame:
    """Detect communities, each identified by its minimum player id. Equivalence classes are never split."""
    classes = _EquivalenceClasses(details)
    sized_edges = (
        classes.edges()
        .join(classes.sizes.toDF("a", "a_size"), "a")
        .join(classes.sizes.toDF("b", "b_size"), "b")
    )
    self_loops = classes.listings().filter("size > 1")
    edges = sized_edges.selectExpr(
        "a", "b", "weight * a_size * b_size AS weight"
    ).union(
        self_loops.select(
            "vertex", "vertex", col("num_games") * pair_count(col("size"))
        )
    )
    labelled = classes.for_players(
        label_communities(classes.sizes.select("vertex"), edges)
    ).toDF("vertex", "label")
    return assign_group_ids(labelled).toDF(
        "player_id", "community_id", "community_size"
    )


def compute_centrality(details: DataFrame) -> DataFrame:
    """Compute each player's weighted degree and weighted PageRank."""
    return pagerank(
        _get_distinct_players(details), build_teammate_cliques(details)
    ).withColumnRenamed("vertex", "player_id")


def find_shortest_paths(details: DataFrame, source: int | None = None) -> DataFrame:
    """Return each player's hop count from ``source`` and predecessor on the path; both are null if unreachable.

    The default source is the player with the most distinct teammates, breaking ties by smallest id.
    """
    players = _get_distinct_players(details)
    cliques = build_teammate_cliques(details)
    if source is None:
        classes = _EquivalenceClasses(details)
        max_degree_row = (
            class_degrees(classes.sizes, classes.edges())
            .orderBy(desc("degree"), "vertex")
            .first()
        )
        source = max_degree_row and max_degree_row.vertex
    paths = players.join(compute_shortest_paths(cliques, source), "vertex", "left")
    return paths.select("vertex", "hops", "via").toDF(
        "player_id", "hops", "via_player_id"
    )
