"""Base class for streaming jobs: landing directory ingestion, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.partitioning import SHUFFLE_PARTITIONS, get_shuffle_partitions
from tallyloom.plans.upkeep.purge import exclude_purged_users
from tallyloom.sources.raw import stream_source
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import StagedLoad, Table, Warehouse

# For tables with no natural partition column. Increase for large tables; the count is fixed after the first write.
DEFAULT_BUCKETS = 8

# State is never evicted, so store it in RocksDB rather than on the heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob(ABC):
    """Transforms the ``inputs`` streams and merges each resulting micro-batch into ``table``.

    Loads are committed atomically with their batch id, which makes writes idempotent: a batch that Spark replays
    after a failure is detected and leaves the table unchanged.
    """

    warehouse: Warehouse

    inputs: ClassVar[tuple[str, ...]]
    table: ClassVar[Table]
    keeps_state: ClassVar[bool] = False

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Their update-mode output forms each micro-batch."""
        return streams[0]

    @abstractmethod
    def stage(self, batch_df: DataFrame) -> list[StagedLoad]:
        """Stage the table updates derived from a micro-batch and the existing rows."""

    def settle(self, changes_df: DataFrame) -> DataFrame:
        """Materialize a batch's changes so that a plan can reuse them without recomputation.

        Reading them back through the warehouse's session also restores adaptive query execution, which is disabled
        for stateful streams.
        """
        return materialize(changes_df, self.warehouse.spark)

    def result(self) -> DataFrame:
        """Return the table as of the latest committed batch."""
        return self.warehouse.read(self.table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table unless it has already been committed."""
        marker_name = f"stream.{self.table.name}"
        if batch_id > self.warehouse.mark(marker_name, -1):
            if self.inputs == ("web_events",):
                batch_df = exclude_purged_users(self.warehouse, batch_df)
            with scratch_scope():
                self.warehouse.publish(
                    *self.stage(batch_df), marks={marker_name: batch_id}
                )
        elif self.keeps_state:
            # Force evaluation with a no-op write: Spark only commits state for batches that have been computed.
            batch_df.write.format("noop").mode("append").save()

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the last checkpoint. Trigger every ``interval`` if set, else process available files and stop."""
        spark = self.warehouse.spark
        streams = (
            stream_source(spark, landing_dir, name, files_per_batch)
            for name in self.inputs
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option(
                "checkpointLocation",
                self.warehouse.folder / f"_streams/{self.table.name}",
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        state_settings = {
            **STATE_ON_DISK,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        }
        with _apply_default_settings(spark, state_settings if self.keeps_state else {}):
            return writer.start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A streaming query copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
