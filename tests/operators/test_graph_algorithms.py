"""Test the graph algorithms on difficult topologies: long chains, hubs and very large cliques."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyloom.operators.graph.cliques import clique_edges, cliques_from_groups
from tallyloom.operators.graph.communities import label_communities
from tallyloom.operators.graph.components import label_components, star_edges
from tallyloom.operators.graph.distance import LEVELS_PER_PLAN, compute_shortest_paths
from tallyloom.operators.graph.edges import assign_group_ids
from tallyloom.operators.graph.pagerank import pagerank
from tallyloom.operators.graph.triangles import count_triangles
from tallyloom.sources.scratch import materialize
from tests.support import graphs
from tests.support.compare import assert_rows


def make_path_edges(start, length):
    return [(vertex, vertex + 1) for vertex in range(start, start + length)]


def star(hub, num_leaves):
    return [(hub, hub + leaf) for leaf in range(1, num_leaves + 1)]


def make_memberships(spark, groups):
    rows = [
        (group_id, vertex) for group_id, group in enumerate(groups) for vertex in group
    ]
    members = materialize(spark.createDataFrame(rows, "number INT, vertex BIGINT"))
    return members.select("vertex").distinct(), members


@pytest.mark.parametrize(
    "edges_per_batch", [1, 10_000], ids=["many chunks", "one chunk"]
)
def test_connected_components_handle_long_chain_hub_and_extreme_ids(
    spark, edges_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    groups = [*make_path_edges(0, 1500), *star(5000, 300), (-(2**63), 2**63 - 1), (-1,)]
    vertices, members = make_memberships(session, groups)
    result = assign_group_ids(
        label_components(vertices, star_edges(members, ["number"]))
    )
    component_by_vertex = graphs.find_connected_components(
        graphs.build_graph_from_groups(groups)
    )
    assert_rows(
        result,
        [
            (vertex, min(component), len(component))
            for vertex, component in component_by_vertex.items()
        ],
    )


def test_shortest_paths_have_no_depth_limit(spark):
    groups = [
        *make_path_edges(0, LEVELS_PER_PLAN + 3),
        (1, 40, 41),
        (41, 40, 42),
        (90, 91),
    ]
    result = compute_shortest_paths(
        cliques_from_groups(make_memberships(spark, groups)[1], ["number"]), source=1
    )
    expected = graphs.search(graphs.build_graph_from_groups(groups), 1)
    assert_rows(
        result.select("vertex", "hops", "via"),
        [(vertex, *path) for vertex, path in expected.items()],
    )


def test_pagerank_is_within_tolerance_on_bipartite_and_isolated_components(spark):
    groups = [
        *star(100, 200),
        *make_path_edges(0, 30),
        (0, 1),
        (0, 1),
        (40, 41, 42, 0),
        (50,),
        (51,),
    ]
    vertices, members = make_memberships(spark, groups)
    scores = pagerank(
        vertices, cliques_from_groups(members, ["number"]), tolerance=1e-4
    ).select("vertex", "score")
    assert dict(scores.collect()) == pytest.approx(
        graphs.pagerank(graphs.build_graph_from_groups(groups)), rel=1e-4
    )


def test_pagerank_and_shortest_paths_handle_clique_too_large_to_expand(spark):
    vertices = spark.range(200_000).toDF("vertex")
    cliques = cliques_from_groups(vertices.withColumn("number", lit(0)), ["number"])
    assert pagerank(vertices, cliques).agg(
        F.min("score"), F.max("score")
    ).first() == pytest.approx((1, 1), rel=1e-3)
    assert_rows(
        compute_shortest_paths(cliques, 5).groupBy("hops", "via").count(),
        [(0, None, 1), (1, 5, 199_999)],
    )


def test_counts_triangles_around_hub(spark):
    groups = [*star(0, 40), *make_path_edges(1, 30), (1, 5, 9, 13), (99,)]
    vertices, members = make_memberships(spark, groups)
    graph = graphs.build_graph_from_groups(groups)
    triangle_counts = {
        vertex: sum(b in graph[a] for a, b in combinations(graph[vertex], 2))
        for vertex in graph
    }
    unit_size_vertices = vertices.withColumn("size", lit(1).cast("bigint"))
    result = count_triangles(
        unit_size_vertices, clique_edges(cliques_from_groups(members, ["number"]))
    ).drop("clustering")
    assert_rows(
        result,
        [(vertex, len(graph[vertex]), triangle_counts[vertex]) for vertex in graph],
    )


def test_community_modularity_is_close_to_louvain_on_random_graph(spark):
    rng = random.Random(1)
    groups = [rng.sample(range(150), 4) for _ in range(200)]
    vertices, members = make_memberships(spark, groups)
    edges = clique_edges(cliques_from_groups(members, ["number"]))
    labels = label_communities(vertices, edges).select("vertex", "label")
    graph = graphs.build_graph_from_groups(groups)
    assert graphs.modularity(graph, dict(labels.collect())) >= 0.85 * graphs.modularity(
        graph, graphs.louvain(graph)
    )


def test_community_modularity_is_close_to_louvain_on_chain_with_increasing_weights(
    spark,
):
    edges = [(vertex + 1, vertex, 1000 + vertex) for vertex in range(400)]
    graph = {vertex: {} for vertex in range(401)}
    for a, b, weight in edges:
        graph[a][b] = graph[b][a] = weight
    edges_df = spark.createDataFrame(edges, "a BIGINT, b BIGINT, weight BIGINT")
    labels = label_communities(spark.range(401).toDF("vertex"), edges_df).select(
        "vertex", "label"
    )
    assert graphs.modularity(graph, dict(labels.collect())) >= 0.95 * graphs.modularity(
        graph, graphs.louvain(graph)
    )
