"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer ID. Adjacent IDs are then
paired and assigned new IDs, halving every document at each level until a single ID remains. IDs come from comparing
the actual values, so two documents end with the same level and ID if and only if their texts are equal. No comparison
involves more than one block of data, regardless of text length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
)

from tallyloom.llm.corpus import (
    WHITE_SPACE,
    document_key,
    filter_documents_by_key,
    null_to_empty,
    materialize,
    materialize_with_cleanup,
)
from tallyloom.operators.partitioning import (
    prepare_for_skew_join,
    get_shuffle_partitions,
)

# Buckets of up to this many rows are too small to benefit from skew handling.
_SMALL_BUCKET = 256


def group_exact_duplicates(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the ID of the retained row), ``group_size`` (in rows),
    ``kept``, ``text_sha256`` of the normalised text, the collision-free ``identity`` and the document key ``doc``.

    The row with the most code points is retained, with ties broken by smallest ID. Exactly one row per group is
    ``kept``, even among fully duplicated rows. Null, empty and blank texts form a single group.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")

    def build_members() -> DataFrame:
        blocks = materialize(_blocks(documents, block_bytes))
        return (
            blocks.filter("position = 0")
            .select("row", "about.*")
            .join(_compute_content_ids(blocks.drop("about")), "row")
        )

    members = materialize_with_cleanup(documents.sparkSession, build_members)
    sort_key = struct((-col("n_chars")).alias("shortness"), "doc", "row", "doc_id")
    groups = members.groupBy("identity").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    return members.join(prepare_for_skew_join(groups), "identity").select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        "text_sha256",
        "identity",
        "doc",
    )


def drop_exact_duplicates(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return the retained row of each group from ``group_exact_duplicates``, with all input columns."""
    return filter_documents_by_key(
        documents, group_exact_duplicates(documents, block_bytes).filter("kept")
    )


def _blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Split each ``row`` into ``width`` blocks of (``position``, ``value``). The first carries the row's metadata."""
    text = null_to_empty("text")
    normalised_text = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text
    )
    rows = documents.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        document_key().alias("doc"),
        length(text).alias("n_chars"),
        normalised_text.cast("binary").alias("bytes"),
    )
    n_blocks = greatest(ceil(octet_length("bytes") / block_bytes), lit(1)).cast("int")
    metadata = struct(
        "doc_id", "doc", "n_chars", sha2("bytes", 256).alias("text_sha256")
    )
    blocks = rows.withColumn(
        "position", explode(sequence(lit(0), n_blocks - 1))
    ).select(
        "row",
        "position",
        n_blocks.alias("width"),
        substring("bytes", col("position") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
        when(col("position") == 0, metadata).alias("about"),
    )
    return blocks.withColumn("bucket", F.hash("value"))


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Compute the ``identity`` of each ``row``: the level at which it reduces to a single ID, and that ID."""
    ids_by_level = []
    n_blocks = blocks.count()
    while n_blocks or not ids_by_level:
        paired = materialize(_pair_adjacent_ids(_assign_value_ids(blocks, n_blocks)))
        content_id = struct(
            lit(len(ids_by_level)).alias("level"), col("value.left").alias("name")
        )
        ids_by_level.append(
            paired.filter("is_whole").select("row", content_id.alias("identity"))
        )
        blocks = paired.filter("NOT is_whole").drop("is_whole")
        n_blocks = blocks.count()
    return reduce(DataFrame.unionByName, ids_by_level)


def _assign_value_ids(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``name`` column that identifies each value by its bucket and its dense rank within that bucket.

    A bucket with more than one task's share of the rows is skewed by a frequently repeated value. Only its distinct
    values are sorted, and their IDs are joined back. There are always fewer skewed buckets than tasks.
    """
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = shiftleft(col("bucket").cast("long"), 32) + rank
    threshold = max(
        n_blocks // get_shuffle_partitions(blocks.sparkSession), _SMALL_BUCKET
    )
    skewed_buckets = [
        row.bucket
        for row in blocks.groupBy("bucket")
        .count()
        .filter(col("count") > threshold)
        .collect()
    ]
    if not skewed_buckets:
        return blocks.withColumn("name", value_id)
    is_skewed = col("bucket").isin(skewed_buckets)
    id_lookup = (
        blocks.filter(is_skewed)
        .select("bucket", "value")
        .distinct()
        .withColumn("name", value_id)
    )
    skewed_blocks = blocks.filter(is_skewed).join(
        materialize(id_lookup), ["bucket", "value"]
    )
    return (
        blocks.filter(~is_skewed)
        .withColumn("name", value_id)
        .unionByName(skewed_blocks)
    )


def _pair_adjacent_ids(blocks: DataFrame) -> DataFrame:
    """Build the next level's blocks by pairing adjacent IDs. A trailing unpaired ID is paired with null."""

    def id_at(offset: int) -> Column:
        return F.max(when(col("position") % 2 == offset, col("name")))

    pairs = blocks.groupBy("row", "width", shiftright("position", 1).alias("half")).agg(
        struct(id_at(0).alias("left"), id_at(1).alias("right")).alias("value")
    )
    return pairs.select(
        "row",
        col("half").alias("position"),
        shiftright(col("width") + 1, 1).alias("width"),
        "value",
        F.hash("value").alias("bucket"),
        (col("width") == 1).alias("is_whole"),
    )
