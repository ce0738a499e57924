"""Twin vertices: vertices with identical group memberships, and therefore the same neighbours and edge weights.

An algorithm can process one representative per equivalence class and account for the rest in closed form. A group
whose members belong to no other group collapses to a single vertex, regardless of its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, lit, shiftright, xxhash64

from tallyloom.operators.graph.edges import symmetrize_edges, assign_group_ids
from tallyloom.sources.scratch import materialize


def find_twins(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each ``vertex`` with the minimum vertex (``first``) and ``size`` of its twin class.

    Memberships are compared by count and a 128-bit digest to avoid collecting a vertex's groups into a single row.
    """
    digests = (bit_xor(xxhash64(lit(salt), *group_cols)) for salt in range(2))
    by_vertex = members.select("vertex", *group_cols).distinct().groupBy("vertex")
    classes = assign_group_ids(
        by_vertex.agg(array(F.count("*"), *digests).alias("label"))
    )
    return materialize(classes.toDF("vertex", "first", "size"))


def class_degrees(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the member ``degree`` of each twin class (``vertex``, ``size``) from the ``edges`` between classes.

    ``twin_pairs`` counts the pairs of a member's neighbours that are guaranteed to be adjacent: two twins, or one of
    the member's own twins and any other neighbour. ``links`` counts the edges incident to the class.
    """
    size = col("size")
    neighbours = symmetrize_edges(edges.select("a", "b")).join(
        classes.toDF("neighbour", "size"), "neighbour"
    )
    neighbour_stats = neighbours.groupBy("vertex").agg(
        F.count("*").alias("links"),
        F.sum(size).alias("others"),
        F.sum(pair_count(size)).alias("within"),
    )
    twin_pairs = col("within") + pair_count(size - 1) + (size - 1) * col("others")
    class_stats = classes.join(neighbour_stats, "vertex", "left").fillna(
        0, ["links", "others", "within"]
    )
    return class_stats.select(
        "vertex",
        "size",
        "links",
        (col("others") + size - 1).alias("degree"),
        twin_pairs.alias("twin_pairs"),
    )


def pair_count(count: Column) -> Column:
    """Return the number of unordered pairs among ``count`` items."""
    return shiftright(count * (count - 1), 1)
