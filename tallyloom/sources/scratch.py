"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = TemporaryFolder(spark, tempfile.gettempdir(), "tallyloom").path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when the scratch scope (or else the application) exits."""
    return _create_scoped_folder(spark, prefix).path


def _create_scoped_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), prefix)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Bounds disk usage in long-running jobs."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, using ``read_session`` if given.

    More expensive than a checkpoint, but downstream plans get column pruning and accurate size statistics. A
    checkpoint inherits its plan's size estimate, which grows without bound in a loop that joins its own results.
    """
    folder = _create_scoped_folder(df.sparkSession, "rows")
    df.write.parquet(folder / "data")
    materialized_df = (
        (read_session or df.sparkSession)
        .read.schema(df.schema)
        .parquet(folder / "data")
    )
    _materialized[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing ``df`` if it came from ``materialize``. It must not be read afterwards."""
    if folder := _materialized.pop(df, None):
        folder.discard()


def materialize_iteration(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize the next iteration of a loop and release ``previous_df``."""
    materialized_df = materialize(df)
    release(previous_df)
    return materialized_df
