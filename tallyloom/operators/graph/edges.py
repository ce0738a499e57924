"""Helpers for undirected edge tables (one row per edge, with endpoints ``a`` and ``b``) and vertex relabelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from tallyloom.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``vertex`` and ``neighbour``, keeping its other columns."""
    directions = [
        struct(col(src).alias("vertex"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directions)), *edges.drop("a", "b").columns)


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its ``label``, ordered so that ``a >= b``. Unlabelled vertices keep their IDs."""
    for endpoint in "ab":
        lookup = labels.select(col("vertex").alias(endpoint), "label")
        edges = (
            edges.join(lookup, endpoint, "left")
            .withColumn(endpoint, coalesce("label", endpoint))
            .drop("label")
        )
    return edges.withColumns({"a": greatest("a", "b"), "b": least("a", "b")})


def resolve_labels(
    vertices: DataFrame, label_mappings: Sequence[DataFrame]
) -> DataFrame:
    """Add each vertex's final ``label`` after applying all ``label_mappings`` in order.

    A label that is missing from a mapping is final. Mappings are composed in reverse, starting with the smallest,
    so the large ones are joined only once.
    """
    composed = None
    for labels in reversed(
        [vertices.withColumn("label", col("vertex")), *label_mappings]
    ):
        if composed is not None:
            lookup = composed.select(
                col("vertex").alias("label"), col("label").alias("_later")
            )
            labels = labels.join(lookup, "label", "left").withColumn(
                "label", coalesce("_later", "label")
            )
        composed = labels.drop("_later")
    return composed


def assign_group_ids(labelled: DataFrame, *aggs: Column) -> DataFrame:
    """Return each ``vertex`` with the ``group_id`` (minimum vertex), ``group_size`` and ``aggs`` of its label.

    The groups are materialized before being joined back so that Spark can apply skew join handling to large groups.
    """
    labelled = materialize(labelled)
    groups = labelled.groupBy("label").agg(
        F.min("vertex").alias("group_id"), count("*").alias("group_size"), *aggs
    )
    return (
        labelled.select("vertex", "label")
        .join(materialize(groups), "label")
        .drop("label")
    )
