"""Queries that run each operator with its production parameters on a full table from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tallyloom.llm.corpus import null_to_empty, read_table
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.exact_dedup import group_exact_duplicates
from tallyloom.llm.html_extraction import extract_main_text
from tallyloom.llm.jaccard_join import similarity_components
from tallyloom.llm.language_id import detect_language, learn_profiles
from tallyloom.llm.line_dedup import remove_repeated_runs
from tallyloom.llm.mixing import plan_mix
from tallyloom.llm.substring_dedup import remove_repeated_spans
from tallyloom.llm.warc import index_captures, read_warc, write_warc
from tallyloom.sources.scratch import create_scratch_folder


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    groups = group_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, then read back and list the captures."""
    archive_dir = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_dir)
    captures = index_captures(read_warc(spark, archive_dir))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and hash the remaining words."""
    deduplicated = remove_repeated_spans(read_table(spark, folder, "documents"))
    normalised_text = trim(
        regexp_replace(null_to_empty("text"), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's language, using profiles trained without the 20% ``held_out`` split."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    language = detect_language(
        spark, col("text"), learn_profiles(documents.filter("NOT held_out"))
    )
    return documents.withColumn("language", language).select(
        "doc_id", "held_out", "language.*"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity of at least 75% on five-word shingles."""
    return similarity_components(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words ``taken`` per document for source weights 5, 2, 1, ... and a budget of 150% of the corpus."""
    return plan_mix(read_table(spark, folder, "documents")).selection.select(
        "doc_id",
        "size",
        col("source_sizes")[0].alias("source_size"),
        col("targets")[0].alias("target"),
        (col("copies") * col("size")).alias("taken"),
        col("sources")[0].alias("source"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines from each document, except for coincidental repeats of a short line."""
    deduplicated = remove_repeated_runs(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
