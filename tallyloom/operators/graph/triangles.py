"""Triangle counts and local clustering coefficients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyloom.operators.graph.twins import class_degrees
from tallyloom.sources.scratch import materialize


def count_triangles(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``degree``, number of ``triangles`` and local ``clustering`` coefficient.

    Each vertex in ``classes`` represents ``size`` twin vertices, and the results apply to each of them. Triangles
    containing two twins are counted in closed form. A triangle across three classes counts once per combination of
    their members.

    Every edge is oriented towards the endpoint with more edges. This bounds out-degree by sqrt(2 * edges) regardless
    of in-degree, and each triangle is found exactly once, as a common out-neighbour of an edge's endpoints.
    """
    edges = materialize(edges.select("a", "b"))
    degrees = materialize(class_degrees(classes, edges))
    ranks = degrees.select("vertex", struct("links", "vertex", "size"))
    ranked = edges.join(ranks.toDF("a", "a_rank"), "a").join(
        ranks.toDF("b", "b_rank"), "b"
    )
    directed = ranked.select(
        least("a_rank", "b_rank").alias("low"),
        greatest("a_rank", "b_rank").alias("high"),
    )
    size_entry = when(col("high.size") > 1, struct("high.vertex", "high.size"))
    adjacency = materialize(
        directed.groupBy(
            col("low.vertex").alias("low"), col("low.size").alias("low_size")
        ).agg(
            collect_list("high.vertex").alias("targets"),
            map_from_entries(collect_list(size_entry)).alias("sizes"),
        )
    )

    def get_class_size(vertex: Column) -> Column:
        return coalesce(try_element_at("sizes", vertex), lit(1))

    n_top = col("all_tops")
    n_low = col("low_size")
    n_mid = col("middle_size")
    edge_triangles = (
        adjacency.withColumn("middle", explode("targets"))
        .join(
            adjacency.selectExpr(
                "low AS middle", "low_size AS middle_size", "targets AS middle_targets"
            ),
            "middle",
        )
        .withColumn("tops", array_intersect("targets", "middle_targets"))
        .withColumn(
            "all_tops",
            aggregate(
                "tops", lit(0).cast("bigint"), lambda acc, v: acc + get_class_size(v)
            ),
        )
    )
    count = (
        when(col("corner") == 0, n_mid * n_top)
        .when(col("corner") == 1, n_low * n_top)
        .otherwise(n_low * n_mid)
    )
    corners = posexplode(concat(array("low", "middle"), "tops")).alias(
        "corner", "vertex"
    )
    counts = (
        edge_triangles.select(n_top, n_low, n_mid, corners)
        .groupBy("vertex")
        .agg(F.sum(count).alias("across"))
    )
    triangles = coalesce("across", lit(0)) + col("twin_pairs")
    clustering = coalesce(
        try_divide(triangles, col("degree") * (col("degree") - 1.0) / 2), lit(0.0)
    )
    return degrees.join(counts, "vertex", "left").select(
        "vertex", "degree", triangles.alias("triangles"), clustering.alias("clustering")
    )
