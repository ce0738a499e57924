"""Shared helpers for corpus operators: table reads, document keys and materialization of intermediate results."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    row_number,
    struct,
    xxhash64,
)

from tallyloom.sources.files import TemporaryFolder
from tallyloom.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Spark's regular expressions treat only the six characters above as whitespace.
WORD = r"\S+"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LAST_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(name: str) -> Column:
    """Cast column ``name`` to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def document_key() -> Column:
    """Build a non-null key that sorts documents by id and distinguishes texts with the same id.

    The key depends only on the row's values, so it is deterministic across scans and task retries.
    """
    sort_id = coalesce(col("doc_id").cast("long"), lit(_LAST_ID))
    return struct(sort_id.alias("id"), xxhash64("doc_id", "text").alias("hash"))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's key as ``doc``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key().alias("doc"), struct("*").alias("row"))


def deduplicate_keyed_rows(keyed_rows: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate the output of ``to_keyed_rows``, deterministically keeping one row per key."""
    window = Window.partitionBy(*key_columns).orderBy(
        xxhash64(col("row").dropFields("text").cast("string"))
    )
    return (
        keyed_rows.withColumn("nth", row_number().over(window))
        .filter("nth = 1")
        .drop("nth")
    )


def filter_documents_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each ``doc`` key in ``keys``."""
    return (
        deduplicate_keyed_rows(to_keyed_rows(documents), "doc")
        .join(keys.select("doc"), "doc", "left_semi")
        .select("row.*")
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for per-document results that are joined back to the texts.

    The results grow with the corpus, so they are never broadcast. They are small enough to hash in each task, which
    avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up the upstream shuffle files."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/data"
    original_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_conf)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate results it wrote."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope():
        return materialize(compute(), folder)


def run_stages(
    documents: DataFrame, stages: Iterable[tuple[str, Stage]], tables_dir: str
) -> DataFrame:
    """Run the named stages on ``documents``, materializing each stage's output and then deleting the previous one."""
    spark = documents.sparkSession
    previous_folder = None
    for name, stage in stages:
        folder = TemporaryFolder(spark, get_checkpoint_dir(spark), name)
        with scratch_scope():
            documents = materialize(stage(spark, documents, tables_dir), folder.path)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return documents
