"""Single-source shortest paths using breadth-first search (BFS) over cliques."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from tallyloom.sources.scratch import materialize

LEVELS_PER_PLAN = 16


def compute_shortest_paths(cliques: DataFrame, source: int) -> DataFrame:
    """Return each reachable ``vertex`` with its ``hops`` from ``source`` and its smallest predecessor (``via``).

    Each BFS level expands a clique from its smallest frontier vertex to all other members, without enumerating
    pairs. Only the last two levels need to be checked to exclude already visited vertices.
    """
    source_row = struct(
        lit(source).cast("bigint").alias("vertex"),
        lit(None).cast("bigint").alias("via"),
    )
    visited = previous = frontier = cliques.sparkSession.tvf.inline(
        array(source_row)
    ).withColumn("hops", lit(0))
    hops = 0
    while True:
        hops += 1
        frontier_members = cliques.join(frontier, "vertex", "left_semi")
        predecessors = frontier_members.groupBy("clique", "size").agg(
            F.min("vertex").alias("via")
        )
        neighbours = (
            cliques.join(predecessors, "clique")
            .groupBy("vertex")
            .agg(F.min("via").alias("via"))
        )
        level = neighbours.join(
            frontier.unionByName(previous), "vertex", "left_anti"
        ).withColumn("hops", lit(hops))
        previous, frontier = frontier, materialize(level)
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if hops % LEVELS_PER_PLAN == 0:
            visited = materialize(visited)
