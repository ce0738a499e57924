"""Merge-on-read streaming jobs that append new versions of changed entities instead of rewriting unchanged rows."""

from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank

from tallyloom.sources.warehouse import StagedLoad
from tallyloom.streaming.job import StreamJob


@dataclass
class VersionedJob(StreamJob):
    """A job whose table has a ``version`` column. Only the rows in each ``entity``'s latest version are current.

    The table is compacted once the appended rows outnumber those left by the last compaction and at least
    ``compact_after`` batches have passed. This keeps the amortized write cost proportional to batch size.
    """

    compact_after: int = field(default=16, kw_only=True)

    entity: ClassVar[tuple[str, ...]]

    def current(self, df: DataFrame) -> DataFrame:
        """Return the rows of each entity's latest version. ``df`` must contain all versions of an entity or none."""
        version_rank = rank().over(
            Window.partitionBy(*self.entity).orderBy(desc("version"))
        )
        return (
            df.withColumn("_place", version_rank)
            .filter("_place = 1")
            .drop("_place", "version")
        )

    def current_of(self, changes_df: DataFrame) -> DataFrame:
        """Return the current rows for the entities in ``changes_df``, reading only the affected partitions."""
        existing_df = self.warehouse.read(
            self.table, self.warehouse.touched_partitions(self.table, changes_df)
        )
        return self.current(
            existing_df.join(changes_df, list(self.entity), "left_semi")
        )

    def stage_version(self, df: DataFrame) -> StagedLoad:
        """Stage ``df`` as a new version that supersedes all earlier rows for its entities."""
        load = self.warehouse.stage(self.table, self._stamped(df), replaces=[])
        base_rows, appended_rows, num_batches = self._growth()
        return replace(
            load,
            marks={
                self._growth_mark: [
                    base_rows,
                    appended_rows + load.rows.count(),
                    num_batches + 1,
                ]
            },
        )

    def compact(self) -> None:
        """Rewrite the table, keeping only the current rows."""
        load = self.warehouse.stage(
            self.table, self._stamped(self.current(self.warehouse.read(self.table)))
        )
        self.warehouse.publish(
            load, marks={self._growth_mark: [load.rows.count(), 0, 0]}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        base_rows, appended_rows, num_batches = self._growth()
        if appended_rows > base_rows and num_batches >= self.compact_after:
            self.compact()

    def result(self) -> DataFrame:
        return self.current(super().result())

    @property
    def _growth_mark(self) -> str:
        return f"growth.{self.table.name}"

    def _growth(self) -> list[int]:
        return self.warehouse.mark(self._growth_mark, [0, 0, 0])

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("version", lit(self.warehouse.version).cast("bigint"))
