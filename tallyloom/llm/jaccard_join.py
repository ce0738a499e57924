"""Exact Jaccard self-join on word shingles, using prefix filtering over token combinations.

Identical texts are deduplicated into one vertex. Sets that share a prefix signature and pass exact size, position and
parity filters become candidate pairs, which are verified against the full sets. Shingles are compared by 64-bit hash.

The number of edges in a cluster of near duplicates is quadratic in its size, but a spanning tree is enough to connect
it. To find connected components, each set is therefore first compared with a hub (a representative set for one of its
signatures), and only candidate pairs still in different components are then enumerated. No edge that could change the
result is skipped.
"""

from dataclasses import dataclass
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
    xxhash64,
)

from tallyloom.llm.corpus import (
    document_key,
    filter_documents_by_key,
    null_to_empty,
    materialize,
    materialize_with_cleanup,
)
from tallyloom.llm.prefix_signatures import PrefixScheme
from tallyloom.llm.shingle_sets import PARITY_WORDS, build_shingle_sets
from tallyloom.operators.graph.components import label_components
from tallyloom.operators.partitioning import prepare_for_skew_join

# Enumerating this many pairs per posting costs about as much as another round of hub matching.
PAIRS_PER_POSTING = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    A-Z are lowercased and text is split on ASCII whitespace. A text with fewer than ``words`` words forms one shingle;
    a text with no words has an empty set and matches nothing. ``class_limits`` are the ascending shingle frequencies
    above which pairs, triples and so on are indexed instead of single shingles. They affect performance, not results.
    """

    words: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")


def similarity_components(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every input row to a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the component), ``is_first`` (true for the
    document that supplies that ID) and the document key ``doc``. Duplicate rows get the same result. ``component_id``
    is null if no document in the component has an ID.
    """

    def label_members() -> DataFrame:
        index = _SignatureIndex(documents, config)
        rows = index.members().join(index.labels(), "vertex", "left")
        return rows.withColumn("label", coalesce("label", "vertex"))

    members = materialize_with_cleanup(documents.sparkSession, label_members)
    representatives = (
        members.filter("size > 0")
        .groupBy("label")
        .agg(F.min(struct("doc", "doc_id")).alias("first"))
    )
    representative = coalesce("first", struct("doc", "doc_id"))
    return members.join(prepare_for_skew_join(representatives), "label", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["doc"] == col("doc")).alias("is_first"),
        "doc",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest ID in each of the ``similarity_components``, with all input columns."""
    return filter_documents_by_key(
        documents,
        materialize(similarity_components(documents, config).filter("is_first")),
    )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from documents to texts.

    Each text is identified by ``text_id``, the smallest document ID with that text. Pairs have ``left_id``,
    ``right_id`` and ``jaccard``; the mapping has ``doc_id`` and ``text_id`` for every input row.
    """
    index = _SignatureIndex(documents, config)
    members = materialize(index.members())
    text_ids = materialize(
        members.groupBy("vertex").agg(F.min("doc_id").alias("text_id"))
    )
    edges = index.verified(
        index.candidates(index.postings.withColumn("label", col("vertex")))
    )
    for side in "ab":
        edges = edges.join(text_ids.toDF(side, f"{side}_id"), side)
    id_columns = least("a_id", "b_id").alias("left_id"), greatest("a_id", "b_id").alias(
        "right_id"
    )
    return edges.select(*id_columns, "jaccard"), members.join(
        text_ids, "vertex"
    ).select("doc_id", "text_id")


class _SignatureIndex:
    """Materialized shingle sets and signature postings for the distinct texts in a DataFrame."""

    def __init__(self, documents: DataFrame, config: SimilarityConfig):
        self._documents = documents
        self._percent = config.percent
        texts = documents.select(
            _digest(), null_to_empty("text").alias("text")
        ).dropDuplicates(["digest"])
        self._texts = materialize(
            texts.withColumns(
                {
                    "vertex": monotonically_increasing_id(),
                    "n_bytes": octet_length("text"),
                }
            )
        )
        self._sets = build_shingle_sets(self._texts, config.words, config.percent)
        self._hopeful = self._sets.filter("tokens IS NOT NULL")
        scheme = PrefixScheme(config.percent, config.class_limits)
        schema = "signature BIGINT, reach BIGINT, vertex BIGINT, size BIGINT"
        self.postings = materialize(
            self._hopeful.drop("parities").mapInArrow(scheme.postings, schema)
        )

    def members(self) -> DataFrame:
        """Return the ``vertex`` and shingle set ``size`` of each document."""
        vertices = self._texts.select("digest", "vertex").join(
            self._sets.select("vertex", "size"), "vertex"
        )
        rows = self._documents.select("doc_id", document_key().alias("doc"), _digest())
        return rows.join(vertices, "digest").drop("digest")

    def labels(self) -> DataFrame:
        """Return the connected component ``label`` of each ``vertex`` that could have an edge.

        Hub matching runs once, then repeats while the remaining pairs far outnumber the postings and the last two
        rounds have at least halved the pair count.
        """
        labels = self._hopeful.selectExpr("vertex", "vertex AS label")
        postings = self.postings.withColumn("label", col("vertex"))
        pair_budget = PAIRS_PER_POSTING * self.postings.count()
        previous_counts = [inf, inf]
        for iteration in count():
            postings, n_pairs = self._unsettled(postings, iteration)
            if not n_pairs:
                return labels
            if iteration and not pair_budget < n_pairs <= previous_counts[-2] / 2:
                return self._merged(labels, self.candidates(postings))
            labels = materialize(self._merged(labels, self._towards_hubs(postings)))
            postings = postings.drop("label", "hub").join(labels, "vertex")
            previous_counts.append(n_pairs)

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return vertex pairs with different labels that share a signature and satisfy the overlap bounds.

        Components are paired first within each signature, so pairs within a component are never generated.
        """
        component_stats = postings.groupBy("signature", "label").agg(
            F.count("*").alias("count"),
            F.max("reach").alias("reach"),
            F.min("size").alias("size"),
        )
        size_sum = col("a_size") + col("b_size")
        within_bounds = self._can_link(least("a_reach", "b_reach"), size_sum)
        smaller_first = array("a_count", "a_label") < array("b_count", "b_label")
        pairs = (
            _prefix_columns(component_stats, "a")
            .join(_prefix_columns(component_stats, "b"), "signature")
            .filter(smaller_first & within_bounds)
        )
        pairs = pairs.select("signature", "a_label", "b_label")
        sketches = postings.join(
            self._hopeful.select("vertex", "parities", size("tokens").alias("held")),
            "vertex",
        )
        for side in "ab":
            pairs = pairs.join(
                _prefix_columns(sketches, side), ["signature", f"{side}_label"]
            )
        parity_diffs = (
            col("a_parities")[word].bitwiseXOR(col("b_parities")[word])
            for word in range(PARITY_WORDS)
        )
        max_overlap = shiftright(
            col("a_held") + col("b_held") - sum(map(bit_count, parity_diffs)), 1
        )
        pairs = pairs.filter(within_bounds & self._can_link(max_overlap, size_sum))
        return pairs.selectExpr(
            "a_vertex AS a", "b_vertex AS b", "a_label", "b_label"
        ).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` of vertices ``a`` and ``b`` that meet the threshold, with their ``jaccard`` similarity."""
        sets = self._hopeful.select("vertex", "size", "tokens")
        rows = pairs
        for side in "ab":
            rows = rows.join(sets.toDF(side, f"{side}_size", f"{side}_tokens"), side)
        overlap = size(array_intersect("a_tokens", "b_tokens"))
        size_sum = col("a_size") + col("b_size")
        jaccard = (overlap / (size_sum - overlap)).alias("jaccard")
        return rows.filter(self._can_link(overlap, size_sum)).select(
            *pairs.columns, jaccard
        )

    def _merged(self, labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify ``pairs``, merge the components they connect and return the updated labels."""
        edges = self.verified(pairs).selectExpr("a_label AS a", "b_label AS b")
        return label_components(labels.toDF("member", "vertex"), edges).selectExpr(
            "member AS vertex", "label"
        )

    def _can_link(self, overlap: Column, size_sum: Column) -> Column:
        return (100 + self._percent) * overlap.cast("long") >= self._percent * size_sum

    def _unsettled(
        self, postings: DataFrame, iteration: int
    ) -> tuple[DataFrame, float]:
        """Return postings that could still merge components, each with its signature's ``hub``, and the pair count.

        The first iteration picks the set with the most overlap slack as the hub. Later iterations pick by hash.
        """
        slack = (100 + self._percent) * col("reach") - self._percent * col("size")
        hub_score = xxhash64("vertex", lit(iteration)) if iteration else slack
        component_stats = postings.groupBy("signature", "label").agg(
            F.count("*").cast("double").alias("count"),
            F.min("size").alias("smallest"),
            F.max(
                struct(hub_score.alias("merit"), "vertex", "label", "size", "reach")
            ).alias("hub"),
        )
        signatures = component_stats.groupBy("signature").agg(
            ((F.sum("count") ** 2 - F.sum(col("count") ** 2)) / 2).alias("pairs"),
            F.min("smallest").alias("smallest"),
            F.max("hub").alias("hub"),
        )
        signatures = materialize(signatures.filter("pairs > 0"))
        active_postings = postings.join(signatures, "signature")
        active_postings = active_postings.filter(
            self._can_link(col("reach"), col("size") + col("smallest"))
        )
        return (
            materialize(active_postings.drop("pairs", "smallest")),
            signatures.agg(F.sum("pairs")).first()[0],
        )

    def _towards_hubs(self, postings: DataFrame) -> DataFrame:
        """Pair each vertex ``a`` with the hub ``b`` from another component that covers the most of its signatures."""
        within_bounds = self._can_link(
            least("reach", "hub.reach"), col("size") + col("hub.size")
        )
        hub_matches = postings.filter(
            (col("label") != col("hub.label")) & within_bounds
        )
        pairs = hub_matches.selectExpr(
            "vertex AS a", "label AS a_label", "hub.vertex AS b", "hub.label AS b_label"
        )
        by_vertex = pairs.groupBy(pairs.columns).count().groupBy("a", "a_label")
        return by_vertex.agg(
            F.max(struct("count", "b", "b_label")).alias("best")
        ).select("a", "a_label", "best.*")


def _digest() -> Column:
    return unhex(sha2(null_to_empty("text"), 256)).alias("digest")


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in df.columns if name != "signature"}
    )
