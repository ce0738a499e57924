"""Graphs represented as weighted cliques, using one row per member instead of one edge per pair.

A clique table has the columns ``clique``, ``vertex``, ``weight`` and ``size``. The weight of the edge between two
vertices is the total weight of the cliques that contain both.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
)

from tallyloom.operators.pairs import meetings
from tallyloom.sources.scratch import materialize


def cliques_from_sets(vertex_sets: DataFrame) -> DataFrame:
    """Build one clique per row from its small ``vertices`` array, preserving the other columns.

    Clique ids are nondeterministic, so the result must be materialized.
    """
    with_ids = vertex_sets.withColumns(
        {"clique": monotonically_increasing_id(), "size": size("vertices")}
    )
    return with_ids.withColumn("vertex", explode("vertices")).drop("vertices")


def cliques_from_groups(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build one clique of weight 1 per group of two or more members, with no upper size limit.

    ``members`` must contain each ``vertex`` only once per group.
    """
    sizes = (
        members.groupBy(*group_cols).agg(count("*").alias("size")).filter("size > 1")
    )
    with_ids = materialize(sizes.withColumn("clique", monotonically_increasing_id()))
    return members.join(with_ids, list(group_cols)).select(
        "clique", "vertex", lit(1).alias("weight"), "size"
    )


def materialize_cliques(*tables: DataFrame) -> DataFrame:
    """Union clique tables without id collisions, and materialize them so that task retries cannot change the ids."""
    parts = (
        table.withColumn("clique", col("clique") * len(tables) + index)
        for index, table in enumerate(tables)
    )
    return materialize(reduce(DataFrame.unionByName, parts))


def clique_edges(cliques: DataFrame) -> DataFrame:
    """Expand a clique table into an edge table with each edge's total ``weight``."""
    pairs = meetings(cliques.select("clique", "vertex", "weight"), ["clique"], "vertex")
    endpoints = col("high.vertex").alias("a"), col("low.vertex").alias("b")
    return pairs.groupBy(*endpoints).agg(F.sum("high.weight").alias("weight"))
