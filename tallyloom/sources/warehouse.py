"""Write-audit-publish for the modelled tables, on plain Parquet.

Each load is written to its own folder and audited. It becomes visible to readers only once it is committed to a
manifest::

    <warehouse>/<table>/load=<id>/<partition>=<value>/part-*.parquet
    <warehouse>/_manifests/<version>.json       each table's live folders and the jobs' progress markers

Files are immutable, so a job can read the table it is replacing, a failed job leaves the tables unchanged, and
multiple tables and their progress markers are committed atomically. A warehouse supports one writing application at a
time and any number of readers.
"""

import json
import threading
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from tallyloom.operators.dedupe import upsert_by_key
from tallyloom.operators.quality import ValidationError, require_valid
from tallyloom.sources.files import Folder, UniqueFolder
from tallyloom.sources.scratch import create_scratch_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Write defaults, used unless the session sets them. A task only falls back to sorting rows by partition, which may
# spill to disk, once it has this many files open.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32

ProgressMarkers = Mapping[str, object] | None


@dataclass(frozen=True)
class Table:
    """Schema, constraints and partitioning of a modelled table.

    ``key`` must be unique and non-null. For keyed tables, ``domains`` restricts columns to the listed values.
    The table has one folder per value of the ``partition`` column, or per hash bucket if ``buckets`` is set.
    ``gather`` rebalances rows by partition before a multi-partition write to avoid producing many small files.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    partition: str | None = None
    buckets: int | None = None
    gather: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def folder_column(self) -> str | None:
        return (
            f"{self.partition}_hash_mod_{self.buckets}"
            if self.buckets
            else self.partition
        )

    def with_folder_column(self, df: DataFrame) -> DataFrame:
        if not self.buckets:
            return df
        return df.withColumn(
            self.folder_column, pmod(xxhash64(self.partition), self.buckets)
        )

    def folders_of(
        self, folders: Collection[str], partitions: Iterable | None
    ) -> list[str]:
        """Return the ``folders`` that belong to ``partitions``, or all of them if ``partitions`` is None."""
        if partitions is None:
            return list(folders)
        dir_names = {
            f"{self.folder_column}={NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        if dir_names and not all(
            f"/{self.folder_column}=" in folder for folder in folders
        ):
            raise ValueError(
                f"{self.name} is not stored by {self.folder_column}; replace it whole to change that"
            )
        return [
            folder
            for folder in folders
            if unquote(folder.rpartition("/")[2]) in dir_names
        ]

    def other_folders(
        self, folders: Collection[str], partitions: Iterable | None
    ) -> set[str]:
        """Return the ``folders`` that do not belong to ``partitions``."""
        return set(folders).difference(self.folders_of(folders, partitions))


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written and audited but not yet published, with the progress markers to commit alongside it."""

    table: Table
    folders: list[str]
    rows: DataFrame
    replaces: Sequence | None
    marks: ProgressMarkers

    @property
    def partitions(self) -> list[str]:
        """The partition values present in this load, as strings."""
        return _parse_partition_values(self.folders)


class Warehouse:
    """A folder of modelled tables, versioned through manifests.

    If ``keep_versions`` is set, a load written by this instance expires once none of that many latest versions
    references it, which bounds disk usage in long-running jobs. Staged loads and loads from other runs never expire.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("keep_versions must be positive")
        self.spark = spark
        self.folder = Folder(spark, path)
        self._keep_versions = keep_versions
        self._own_loads: dict[str, UniqueFolder] = {}
        self._last_named: dict[str, int] = {}
        self._lock = threading.RLock()
        versions = [
            name.removesuffix(".json") for name in self.folder.children("_manifests")
        ]
        self._version = (
            max((int(version) for version in versions if version.isdigit()), default=1)
            - 1
        )
        self._manifest = {"tables": {}, "marks": {}}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage. It lasts at most until the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @property
    def version(self) -> int:
        """The latest manifest version, equal to the number of commits so far."""
        self._latest()
        return self._version

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the published table, or of the given partitions. Later writes do not affect it."""
        return self._scan(
            table, table.folders_of(self._live_folders(table), partitions)
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return table.name in self._latest()["tables"]

    def partitions(self, table: Table) -> list[str]:
        """Return the published partition values of a partitioned table, as strings."""
        return _parse_partition_values(self._live_folders(table))

    def mark(self, name: str, default=None):
        """Return the latest published value of a progress marker."""
        return self._latest()["marks"].get(name, default)

    def stage(
        self,
        table: Table,
        df: DataFrame,
        replaces: Sequence | None = None,
        marks: ProgressMarkers = None,
        step: str = "",
    ) -> StagedLoad:
        """Write and audit ``df`` as a replacement for the partitions listed in ``replaces``.

        None overwrites the whole table and an empty list appends. If ``step`` is given, a receipt file records the
        load, so a job that restarts before its next commit reuses the load instead of recomputing it.
        """
        receipt_path = (
            f"_receipts/{self.version}-{table.name}-{step}.json" if step else None
        )
        if receipt_path and self.folder.exists(receipt_path):
            folders = json.loads(self.folder.read_text(receipt_path))
            return StagedLoad(
                table, folders, self._scan(table, folders), replaces, marks
            )
        folders = self._write_files(
            table, df, gather=table.gather and len(replaces or ()) != 1
        )
        if replaces:
            self._require_no_mixing(table, folders, replaces)
        staged_df = self._scan(table, folders)
        if table.key:
            require_valid(staged_df, table.name, table.key, table.domains)
        if receipt_path:
            self.folder.create_text(receipt_path, json.dumps(folders))
        return StagedLoad(table, folders, staged_df, replaces, marks)

    def publish(self, *loads: StagedLoad, marks: ProgressMarkers = None) -> None:
        """Atomically commit the staged loads, their progress markers and any additional ``marks``."""
        with self._lock:
            latest_manifest = self._latest()
            tables = dict(latest_manifest["tables"])
            progress = {**latest_manifest["marks"], **(marks or {})}
            for load in loads:
                retained_folders = load.table.other_folders(
                    tables.get(load.table.name, []), load.replaces
                )
                tables[load.table.name] = sorted(retained_folders.union(load.folders))
                progress.update(load.marks or {})
            manifest = json.dumps({"tables": tables, "marks": progress}, indent=1)
            self.folder.create_text(_get_manifest_path(self._version + 1), manifest)
            if self._keep_versions:
                self._expire()

    def write(
        self,
        table: Table,
        df: DataFrame,
        replaces: Sequence | None = None,
        marks: ProgressMarkers = None,
    ) -> DataFrame:
        """Stage and publish a single load, and return a DataFrame over the written files."""
        load = self.stage(table, df, replaces, marks)
        self.publish(load)
        return load.rows

    def touched_partitions(self, table: Table, df: DataFrame) -> list | None:
        """Return the distinct partition values (or hash buckets) in ``df``, or None for an unpartitioned table."""
        if not table.partition:
            return None
        return [
            row[0]
            for row in table.with_folder_column(df)
            .select(table.folder_column)
            .distinct()
            .collect()
        ]

    def stage_merge(
        self,
        table: Table,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> StagedLoad:
        """Stage a rewrite of the partitions affected by ``changes_df``, applying ``merge_fn`` to the existing rows."""
        affected_partitions = self.touched_partitions(table, changes_df)
        return self.stage(
            table, merge_fn(self.read(table, affected_partitions)), affected_partitions
        )

    def stage_upsert(self, table: Table, changes_df: DataFrame) -> StagedLoad:
        """Stage an upsert by key. The table's key must determine its partition.

        ``changes_df`` is evaluated more than once, so checkpoint it unless it is cheap to compute.
        """
        return self.stage_merge(
            table,
            changes_df,
            lambda target_df: upsert_by_key(target_df, changes_df, table.key),
        )

    def upsert(self, table: Table, changes_df: DataFrame) -> None:
        """Stage and publish an upsert."""
        self.publish(self.stage_upsert(table, changes_df))

    def _latest(self) -> dict:
        with self._lock:
            while self.folder.exists(_get_manifest_path(self._version + 1)):
                self._manifest = json.loads(
                    self.folder.read_text(_get_manifest_path(self._version + 1))
                )
                self._version += 1
            return self._manifest

    def _expire(self) -> None:
        live_loads = {
            folder.split("/")[1]
            for folders in self._latest()["tables"].values()
            for folder in folders
        }
        self._last_named |= {
            name: self._version for name in live_loads if name in self._own_loads
        }
        for name, version in list(self._last_named.items()):
            if version <= self._version - self._keep_versions:
                del self._last_named[name]
                self._own_loads.pop(name).discard()

    def _live_folders(self, table: Table) -> list[str]:
        return self._latest()["tables"].get(table.name, [])

    def _require_no_mixing(
        self, table: Table, folders: list[str], replaces: Sequence
    ) -> None:
        """Reject writes to retained partitions, which could introduce duplicate keys that the audit would miss."""
        retained_partitions = _parse_partition_values(
            table.other_folders(self._live_folders(table), replaces)
        )
        if overlap := set(retained_partitions).intersection(
            _parse_partition_values(folders)
        ):
            raise ValidationError(
                f"rows for {table.name} lie outside the partitions to replace, in {sorted(overlap)}"
            )

    def _write_files(self, table: Table, df: DataFrame, gather: bool) -> list[str]:
        schema = table.schema
        df = df.select(schema.names)
        if df.schema.simpleString() != schema.simpleString():
            raise TypeError(
                f"{table.name} is declared as {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        # The "x" prefix stops Spark's partition discovery from inferring a numeric type for the load id.
        load_folder = UniqueFolder(self.spark, self.folder / table.name, "load=x")
        if self._keep_versions:
            self._own_loads[load_folder.name] = load_folder
        path = f"{table.name}/{load_folder.name}"
        conf = df.sparkSession.conf
        codec = conf.get(CODEC_SETTING, CODEC)
        if not table.partition:
            df.write.parquet(self.folder / path, compression=codec)
            return [path]
        df = table.with_folder_column(df)
        if gather:
            df = df.hint("rebalance", table.folder_column)
        # Leave this set on the session: Spark has no per-write option, and unsetting it would break concurrent writes.
        if conf.get(OPEN_FILES_SETTING, None) is None:
            conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        df.write.partitionBy(table.folder_column).parquet(
            self.folder / path, compression=codec
        )
        return [
            f"{path}/{name}"
            for name in self.folder.children(path)
            if name.startswith(f"{table.folder_column}=")
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        schema = table.schema
        if not folders:
            # limit(0) lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder / table.name
        )
        return reader.parquet(*(self.folder / folder for folder in folders)).select(
            schema.names
        )


def _parse_partition_values(folders: Iterable[str]) -> list[str]:
    return sorted({unquote(folder.rpartition("=")[2]) for folder in folders})


def _get_manifest_path(version: int) -> str:
    return f"_manifests/{version:010d}.json"
