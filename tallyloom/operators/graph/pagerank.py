"""Weighted PageRank, computed on cliques."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, try_divide, when

from tallyloom.operators.graph.cliques import cliques_from_sets, materialize_cliques
from tallyloom.sources.scratch import materialize, materialize_iteration

STEPS_PER_PLAN = 8


def pagerank(
    vertices: DataFrame,
    cliques: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each ``vertex`` with its ``strength`` (weighted degree) and PageRank ``score``. Scores average 1.

    Isolated vertices distribute their score uniformly, which only increases the base score of every vertex. The
    remaining scores solve a linear system whose eigenvalues are real because the graph is undirected. This allows
    Chebyshev iteration, which converges in about half as many steps as power iteration.

    Iteration stops once no residual exceeds ``tolerance`` times the base score. The system's inverse is
    non-negative, which bounds the relative error of every score by ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    vertex_weights = cliques.groupBy("vertex").agg(
        F.sum(col("weight") * (col("size") - 1)).alias("strength"),
        F.sum("weight").alias("echo"),
        F.sum(F.abs("weight")).alias("echo_bound"),
    )
    vertices = materialize(
        vertices.join(vertex_weights, "vertex", "left").fillna({"strength": 0})
    )
    isolated_fraction, max_self_loop_ratio = vertices.agg(
        avg((col("strength") == 0).cast("int")),
        F.max(try_divide("echo_bound", "strength")),
    ).first()
    base_score = (1 - damping) / (1 - damping * (isolated_fraction or 0))
    eigenvalue_bounds = 1 - damping, 1 + damping * min(max_self_loop_ratio or 0, 1)

    non_isolated = vertices.filter("strength > 0")
    members = _members(non_isolated, cliques)
    scores = non_isolated.select("vertex", "strength", lit(1.0).alias("score"))
    residual = 1.0
    while residual and residual > tolerance * base_score:
        previous_scores = scores
        for step_size in [
            *_chebyshev_step_sizes(
                *eigenvalue_bounds, tolerance * base_score / residual
            ),
            1.0,
        ]:
            scores = _update_scores(scores, members, base_score, damping, step_size)
        scores = materialize_iteration(previous_scores, scores)
        (residual,) = scores.agg(F.max(F.abs("residual"))).first()
    scored = vertices.join(scores.drop("strength"), "vertex", "left")
    return scored.select("vertex", "strength", "score").fillna({"score": base_score})


def _members(vertices: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return the clique memberships plus a singleton clique for each vertex.

    The singleton cancels the vertex's contribution to itself through its other cliques. It also carries the previous
    score, so each step reads the scores only once and steps can be chained in a single query plan.
    """
    members = cliques.join(vertices.select("vertex", "strength"), "vertex")
    singletons = vertices.select(
        array("vertex").alias("vertices"), "strength", (-col("echo")).alias("weight")
    )
    return materialize_cliques(members, cliques_from_sets(singletons))


def _update_scores(
    scores: DataFrame, members: DataFrame, base: float, damping: float, step_size: float
) -> DataFrame:
    """Update each score by ``step_size`` times its ``residual``.

    Both aggregations group by more columns than the next join key. This forces a separate shuffle for that join,
    so Spark can split partitions skewed by a high-degree vertex or a very large clique.
    """
    flow, strength = col("flow"), col("strength")
    outgoing = members.drop("strength").join(scores, "vertex")
    flows = outgoing.groupBy("clique", "weight").agg(
        F.sum(col("score") / strength).alias("flow")
    )
    old_score = F.max(when(col("size") == 1, flow)) * strength
    residual = base + damping * F.sum(flow * col("weight")) - old_score
    incoming = (
        members.drop("weight").join(flows, "clique").groupBy("vertex", "strength")
    )
    return incoming.agg(
        (old_score + step_size * residual).alias("score"), residual.alias("residual")
    )


def _chebyshev_step_sizes(
    min_eigenvalue: float, max_eigenvalue: float, target_ratio: float
) -> list[float]:
    """Return Chebyshev step sizes that scale the residual by ``target_ratio``, subject to the per-plan step limit."""
    centre = (max_eigenvalue + min_eigenvalue) / 2
    radius = (max_eigenvalue - min_eigenvalue) / 2
    required_steps = math.ceil(
        math.acosh(1 / target_ratio) / math.acosh(centre / radius)
    )
    num_steps = min(required_steps, STEPS_PER_PLAN - 1)
    return [
        1 / (centre - radius * math.cos(math.pi * (step + 0.5) / num_steps))
        for step in range(num_steps)
    ]
