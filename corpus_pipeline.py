"""Five-stage pipeline that builds a training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///tables hdfs:///mix

The input directory contains ``documents.parquet`` (doc_id, text, lang, source) and ``benchmark.parquet``. Each stage is
materialized as Parquet, so losing an executor recomputes at most part of one stage. Every stage preserves its input
columns, regardless of their names, and returns an empty result for empty input. Texts are never truncated.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.corpus import read_table, run_stages
from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.jaccard_join import drop_near_duplicates
from tallyloom.llm.language_id import keep_known_languages, learn_profiles
from tallyloom.llm.line_dedup import strip_repeated_runs
from tallyloom.llm.mixing import mix_documents
from tallyloom.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages.

    Rows with a null ``lang`` are classified like any other. If no row is labelled, only texts without letters are
    dropped.
    """
    return keep_known_languages(docs, learn_profiles(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, except incidental repeats of short lines, and drop documents that become empty.

    Null and empty texts pass through unchanged, as do rows whose only duplicate has the same id.
    """
    return strip_repeated_runs(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. A text without words is its own cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or a whole shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights.

    A null source counts as its own source. Texts without words are dropped.
    """
    return mix_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``."""
    return run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
