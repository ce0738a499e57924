"""Community detection that optimizes weighted modularity by parallel greedy merging, then single-vertex moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyloom.operators.graph.edges import symmetrize_edges, resolve_labels, relabel
from tallyloom.sources.scratch import checkpoint, materialize, release


def label_communities(
    vertices: DataFrame, edges: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Assign each ``vertex`` a community ``label``. Labels propagate only along edges.

    A vertex may represent several merged vertices, with a self-loop holding their internal edge weight.

    The first phase merges whole communities, contracting the graph on every iteration. The second moves individual
    vertices to correct poor early merges. An iteration is accepted only if it increases modularity, and a phase ends
    once the relative gain no longer exceeds ``min_gain``.
    """
    edges = materialize(edges.select("a", "b", "weight"))
    if edges.isEmpty():
        return resolve_labels(vertices, [])

    graph, merges = edges, []
    volumes, modularity = _compute_volumes_and_modularity(graph)
    strengths = volumes
    improving = True
    while improving:
        merge = materialize(_merge_communities(graph, volumes, salt=len(merges)))
        contracted = materialize(_contract(graph, merge))
        new_volumes, new_modularity = _compute_volumes_and_modularity(contracted)
        improving = new_modularity - modularity > min_gain * abs(new_modularity)
        if new_modularity > modularity:
            if graph is not edges:
                release(graph)
            graph = contracted
            volumes = new_volumes
            modularity = new_modularity
            merges = [*merges, merge]

    labels = materialize(resolve_labels(strengths.select("vertex"), merges))
    improving = True
    while improving:
        new_labels = materialize(_find_best_moves(edges, labels, strengths, volumes))
        new_volumes, new_modularity = _compute_volumes_and_modularity(
            relabel(edges, new_labels)
        )
        improving = new_modularity - modularity > min_gain * abs(new_modularity)
        if new_modularity > modularity:
            release(labels)
            labels = new_labels
            volumes = new_volumes
            modularity = new_modularity
    return resolve_labels(vertices, [labels])


def _contract(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract the graph to one vertex per label, with intra-community weight stored as self-loops."""
    return relabel(graph, labels).groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _compute_volumes_and_modularity(graph: DataFrame) -> tuple[DataFrame, float]:
    """Return each vertex's ``volume`` (weighted degree) and ``share`` of the total, along with the modularity.

    Modularity is computed with each vertex as its own community.
    """
    loop_weight = F.sum(
        when(col("vertex") == col("neighbour"), col("weight")).otherwise(0)
    )
    by_vertex = symmetrize_edges(graph).groupBy("vertex")
    volumes = materialize(
        by_vertex.agg(F.sum("weight").alias("volume"), loop_weight.alias("inner"))
    )
    total, internal, sum_squares = volumes.agg(
        F.sum("volume"), F.sum("inner"), F.sum(F.pow("volume", 2))
    ).first()
    shares = volumes.select("vertex", "volume", (col("volume") / total).alias("share"))
    return shares, internal / total - sum_squares / total**2


def _merge_communities(graph: DataFrame, volumes: DataFrame, salt: int) -> DataFrame:
    """Run one merge iteration and return each community's new label.

    Each community proposes to the neighbour with the highest modularity gain. Mutual proposals merge, and a community
    with no incoming proposals joins its target. Along a chain of proposals, randomized symmetry breaking pairs up
    neighbours. All other merges are deferred, so merges stay local while a constant fraction still completes in
    every iteration.
    """
    gains = (
        graph.filter("a <> b")
        .join(volumes.select(col("vertex").alias("a"), "volume"), "a")
        .join(volumes.select(col("vertex").alias("b"), "share"), "b")
        .selectExpr(
            "a", "b", "weight - volume * share AS gain", "xxhash64(a, b) AS lot"
        )
        .filter("gain > 0")
    )
    targets = (
        symmetrize_edges(gains)
        .groupBy("vertex")
        .agg(F.max(struct("gain", "lot", "neighbour")).alias("best"))
    )
    # Gains are symmetric, so a community's proposal is mutual exactly when its target is also its best proposer.
    proposals = targets.selectExpr(
        "vertex AS a",
        "best.neighbour AS b",
        "vertex AS picker",
        "best.gain",
        "best.lot",
    )
    is_proposer = col("vertex") == col("picker")
    roles = checkpoint(
        symmetrize_edges(proposals)
        .unionByName(volumes.select("vertex"), allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            F.max(when(is_proposer, col("neighbour"))).alias("pick"),
            F.max(
                when(~is_proposer, struct("gain", "lot", "neighbour"))
            ).neighbour.alias("suitor"),
            count_if(~is_proposer).alias("suitors"),
        )
    )
    vertex_bit, target_bit = (
        xxhash64(lit(salt), column) > 0 for column in ("vertex", "pick")
    )
    joins_target = (col("suitors") == 0) | (
        (col("suitors") == 1) & vertex_bit & ~target_bit
    )
    centre = coalesce(when(joins_target, col("pick")), "vertex")
    merged_label = when(
        col("pick") == col("suitor"), least("vertex", "pick")
    ).otherwise(col("vertex"))
    centres = roles.select(col("vertex").alias("centre"), merged_label.alias("label"))
    return (
        roles.select("vertex", centre.alias("centre"))
        .join(centres, "centre")
        .drop("centre")
    )


def _find_best_moves(
    edges: DataFrame, labels: DataFrame, strengths: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Return each vertex's label with the highest modularity gain, chosen from its own and its neighbours' labels."""
    adjacent = symmetrize_edges(edges.filter("a <> b")).join(
        labels.withColumnRenamed("vertex", "neighbour"), "neighbour"
    )
    current_labels = labels.select(
        "vertex", "label", lit(0).alias("weight"), lit(True).alias("is_own")
    )
    candidates = (
        adjacent.select("vertex", "label", "weight", lit(False).alias("is_own"))
        .unionByName(current_labels)
        .groupBy("vertex", "label")
        .agg(F.sum("weight").alias("weight"), bool_or("is_own").alias("is_own"))
        .join(volumes.selectExpr("vertex AS label", "volume AS label_volume"), "label")
        .join(strengths, "vertex")
    )
    volume_without_vertex = col("label_volume") - when(
        col("is_own"), col("volume")
    ).otherwise(0)
    gain = col("weight") - volume_without_vertex * col("share")
    return candidates.groupBy("vertex").agg(
        F.max(struct(gain, "is_own", "label")).label.alias("label")
    )
