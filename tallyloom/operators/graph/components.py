"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, xxhash64

from tallyloom.operators.graph.edges import resolve_labels, relabel
from tallyloom.sources.scratch import materialize, materialize_iteration

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
BATCHES_PER_CHUNK = 100


def star_edges(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Link each ``vertex`` to its group's minimum vertex, giving the same connectivity as all pairwise edges."""
    hubs = members.groupBy(*group_cols).agg(
        F.min("vertex").alias("b"), F.max("vertex").alias("_greatest")
    )
    joined = members.join(
        materialize(hubs.filter("b < _greatest").drop("_greatest")), list(group_cols)
    )
    return joined.select(col("vertex").alias("a"), "b").filter("a <> b").distinct()


def label_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` column to ``vertices`` that identifies each vertex's connected component.

    Each iteration ranks the vertices by a newly salted hash, relabels every vertex with the lowest-ranked vertex it
    is connected to in any chunk of edges, and drops self-loops. A vertex is compared with at least all its neighbours
    regardless of partitioning, so the graph shrinks by a constant factor per iteration and even long chains converge
    quickly.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b"))
    label_mappings = []
    while not edges.isEmpty():
        local_roots = _find_local_roots(edges, salt=len(label_mappings))
        labels = materialize(
            local_roots.groupBy("vertex").agg(min_by("first", "rank").alias("label"))
        )
        edges = materialize_iteration(
            edges, relabel(edges, labels).filter("a <> b").distinct()
        )
        label_mappings.append(labels)
    return resolve_labels(vertices, label_mappings)


def _find_local_roots(edges: DataFrame, salt: int) -> DataFrame:
    """Return the lowest-ranked connected vertex (``first``) and its ``rank`` for each ``vertex`` in each chunk."""

    def find_roots(endpoints: np.ndarray, num_vertices: int) -> np.ndarray:
        parent = np.arange(num_vertices)
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return parent

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            a, b, a_rank, b_rank = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            ranks, idx, endpoints = np.unique(
                np.concatenate([a_rank, b_rank]), return_index=True, return_inverse=True
            )
            vertex_ids = np.concatenate([a, b])[idx]
            roots = find_roots(endpoints.reshape(2, -1), len(vertex_ids))
            yield pa.record_batch(
                {"vertex": vertex_ids, "first": vertex_ids[roots], "rank": ranks[roots]}
            )

    # For a given salt, this hash is collision-free on BIGINT, so a rank uniquely identifies its vertex.
    ranked = edges.select(
        "a",
        "b",
        *(xxhash64(lit(salt), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    return ranked.mapInArrow(
        contract_partition, "vertex BIGINT, first BIGINT, rank BIGINT"
    )
