"""Loaders that maintain warehouse tables: an initial backfill, then one incremental load per period.

Each table's progress marker is published together with its rows. As a result, a loader refuses to skip a period,
reloading a period overwrites it, and a restarted job knows where to resume.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from operator import call
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from tallyloom.concurrency import map_concurrently
from tallyloom.operators.activity_words import ActivityBitmasks
from tallyloom.operators.cumulative import CumulativeSpec, Period
from tallyloom.operators.date_lists import DateLists
from tallyloom.operators.month_arrays import MonthArrays, days_in_month
from tallyloom.operators.scd import Scd2Spec
from tallyloom.sources.scratch import checkpoint, materialize
from tallyloom.sources.warehouse import StagedLoad, ProgressMarkers, Table, Warehouse

log = logging.getLogger(__name__)

# The unpublished loads of one step, keyed by table name.
StagedLoads = Mapping[str, StagedLoad]


def shift_period(period: Period, offset: int) -> Period:
    """Shift ``period`` by ``offset`` years, seasons or days."""
    return period + (timedelta(offset) if isinstance(period, date) else offset)


class Coverage(NamedTuple):
    """The range of periods an incremental load can build on. ``first`` is None if there is no lower bound.

    ``since`` is the earliest activity date a daily table includes, or None if it includes all activity.
    """

    first: Period | None
    last: Period
    since: date | None = None

    def includes(self, period: Period) -> bool:
        return (self.first is None or self.first <= period) and period <= self.last

    def counts(self, day: Column) -> Column:
        """Return a predicate for whether a daily table includes activity on ``day``."""
        return day.between(self.since, self.last) if self.since else day <= self.last

    def stored_snapshots(self, snapshots: DataFrame, period_col: str) -> DataFrame:
        """Filter out ``snapshots`` older than the first stored one."""
        return (
            snapshots
            if self.first is None
            else snapshots.filter(col(period_col) >= self.first)
        )

    def as_marks(self, table: Table) -> ProgressMarkers:
        return {
            table.name: [
                period.isoformat() if isinstance(period, date) else period
                for period in self
            ]
        }

    @classmethod
    def of(cls, warehouse: Warehouse, table: Table) -> "Coverage | None":
        marker = warehouse.mark(table.name)
        return marker and cls(
            *(
                date.fromisoformat(period) if isinstance(period, str) else period
                for period in marker
            )
        )


@dataclass
class Loader(ABC):
    """Base class for loaders. The ``stage_`` methods write and audit; the others also publish."""

    warehouse: Warehouse
    table: Table
    since: date | None = field(default=None, kw_only=True)

    # Whether the table depends on an upstream table, whose load for the same period must be staged first.
    is_derived: ClassVar[bool] = False

    @property
    def coverage(self) -> Coverage:
        coverage = Coverage.of(self.warehouse, self.table)
        if not coverage:
            raise ValueError(f"{self.table.name} has not been loaded yet")
        return coverage

    def backfill(self, through: Period) -> DataFrame:
        """Rebuild the table for all periods up to and including ``through``, and return it."""
        return self._publish(self.stage_backfill(through, {}))

    def advance(self, period: Period) -> DataFrame:
        """Load ``period`` incrementally on top of the previous period, and return the rows written."""
        return self._publish(self.stage_period(period, {}))

    @abstractmethod
    def stage_backfill(
        self, through: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        """Stage a full load of the table."""

    @abstractmethod
    def stage_period(
        self, period: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        """Stage an incremental load of one period."""

    def _publish(self, load: StagedLoad) -> DataFrame:
        self.warehouse.publish(load)
        return load.rows

    def _coverage_with(self, period: Period) -> Coverage:
        coverage = self.coverage
        if not coverage.includes(shift_period(period, -1)):
            raise ValueError(
                f"{self.table.name} cannot load {period}: it is not stored as of {shift_period(period, -1)}"
            )
        return coverage._replace(last=max(coverage.last, period))

    def _marks(self, first: Period | None, last: Period) -> ProgressMarkers:
        return Coverage(first, last, self.since).as_marks(self.table)


@dataclass
class SnapshotLoader(Loader):
    """Loads one snapshot partition per period, derived from the previous snapshot and the period's ``activity``."""

    shape: CumulativeSpec | DateLists | ActivityBitmasks
    activity: DataFrame

    def seed(self, period: Period) -> DataFrame:
        """Initialize the table with the snapshot for ``period``, without backfilling earlier ones."""
        rows = self.shape.snapshot(self.activity, period)
        return self.warehouse.write(
            replace(self.table, gather=False), rows, marks=self._marks(period, period)
        )

    def snapshot(self, period: Period) -> DataFrame:
        """Read the snapshot for ``period`` if it is stored, otherwise compute it from the activity."""
        coverage = Coverage.of(self.warehouse, self.table)
        if coverage and coverage.includes(period):
            return self.warehouse.read(self.table, [period])
        return self.shape.snapshot(self.activity, period)

    def stage_backfill(
        self, through: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        rows = self.shape.snapshots(self.activity, through)
        # Snapshots are repartitioned before they are exploded; doing so afterwards would shuffle far more data.
        return self.warehouse.stage(
            replace(self.table, gather=False),
            rows,
            None,
            self._marks(None, through),
            step,
        )

    def stage_period(
        self, period: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        markers = self._coverage_with(period).as_marks(self.table)
        rows = self.shape.advance(
            self.warehouse.read(self.table, [shift_period(period, -1)]),
            self.activity,
            period,
        )
        return self.warehouse.stage(self.table, rows, [period], markers, step)

    def stage_repair(self) -> list[StagedLoad]:
        """Stage an upsert of recomputed snapshots for the entities in ``activity``, if the table has been loaded."""
        coverage = Coverage.of(self.warehouse, self.table)
        if not coverage:
            return []
        rows = coverage.stored_snapshots(
            self.shape.snapshots(self.activity, coverage.last), self.table.partition
        )
        return [self.warehouse.stage_upsert(self.table, materialize(rows))]


@dataclass
class HistoryLoader(Loader):
    """Loads the SCD Type 2 history of a cumulative table. Every row records the latest merged period."""

    shape: Scd2Spec
    source: SnapshotLoader

    is_derived = True

    def ranges(self, through: Period) -> DataFrame:
        """Compute the history as of ``through`` from the source's activity."""
        spans = self.source.shape.spans(
            self.source.activity, through, self.shape.start, self.shape.end
        )
        return self._stamp(self.shape.backfill(spans), through)

    def merge_afresh(self, period: int) -> DataFrame:
        """Backfill the history through the previous period, seed the snapshot for ``period``, and merge the two."""
        init_tasks = [
            lambda: self.backfill(period - 1),
            lambda: self.source.seed(period),
        ]
        map_concurrently(self.warehouse.spark, call, init_tasks)
        return self.advance(period)

    def snapshots_in_ranges(self, since: int, *derived_cols: Column) -> DataFrame:
        """Join each stored snapshot from ``since`` onward to the bounds of its SCD validity range.

        ``derived_cols`` are added before the join to avoid shuffling arrays that are only needed to compute them.
        """
        key = self.shape.key
        period = self.source.shape.period
        start = self.shape.start
        end = self.shape.end
        periods = explode(sequence(greatest(start, lit(since)), end)).alias(period)
        ranges = (
            self.warehouse.read(self.table)
            .filter(col(end) >= since)
            .select(*key, periods, start, end)
        )
        snapshots = self.warehouse.read(
            self.source.table, range(since, self.coverage.last + 1)
        )
        return snapshots.select("*", *derived_cols).join(ranges, [*key, period])

    def stage_backfill(
        self, through: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        return self.warehouse.stage(
            self.table, self.ranges(through), None, self._marks(through, through), step
        )

    def stage_period(
        self, period: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        markers = (
            self._coverage_with(period)._replace(first=period - 1).as_marks(self.table)
        )
        source_load = staged.get(self.source.table.name)
        snapshot = source_load.rows if source_load else self.source.snapshot(period)
        rows = self.shape.advance(self.warehouse.read(self.table), snapshot, period)
        return self.warehouse.stage(
            self.table, self._stamp(rows, period), None, markers, step
        )

    def _stamp(self, rows: DataFrame, period: Period) -> DataFrame:
        return rows.withColumn(self.source.shape.period, lit(period))


@dataclass
class MonthArrayLoader(Loader):
    """Loads a reduced fact table partitioned by month. A daily load reads and rewrites only its month's partition."""

    shape: MonthArrays
    daily: DataFrame

    def stage_backfill(
        self, through: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        rows = self.shape.build(
            self.daily.filter(col("date") <= through), days_in_month(through)
        )
        return self.warehouse.stage(
            self.table, rows, None, self._marks(None, through), step
        )

    def stage_period(
        self, period: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        markers = self._coverage_with(period).as_marks(self.table)
        month = period.replace(day=1)
        existing = self.warehouse.read(self.table, [month])
        rows = self.shape.patch(
            existing, self.daily.filter(col("date") == period), lit(period.day)
        )
        return self.warehouse.stage(self.table, rows, [month], markers, step)


@dataclass
class DistinctRowsLoader(Loader):
    """Loads already deduplicated ``rows``, partitioned by period. Existing rows, e.g. from a stream, are preserved."""

    rows: DataFrame

    def stage_backfill(
        self, through: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        return self._stage(
            col(self.table.partition) <= through, None, self._marks(None, through), step
        )

    def stage_period(
        self, period: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        markers = self._coverage_with(period).as_marks(self.table)
        return self._stage(col(self.table.partition) == period, [period], markers, step)

    def _stage(
        self,
        predicate: Column,
        periods: list[Period] | None,
        markers: ProgressMarkers,
        step: str,
    ) -> StagedLoad:
        rows = self.rows.filter(predicate)
        existing = self.warehouse.read(self.table, periods)
        if existing.inputFiles():
            rows = rows.unionByName(existing).distinct()
        return self.warehouse.stage(self.table, rows, periods, markers, step)


@dataclass
class DerivedLoader(Loader):
    """Delegates to the loader that ``over`` builds from ``source``, a warehouse table partitioned by period."""

    source: Table
    over: Callable[[DataFrame], Loader]

    is_derived = True

    def stage_backfill(
        self, through: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        return self._fed(staged, None).stage_backfill(through, staged, step)

    def stage_period(
        self, period: Period, staged: StagedLoads, step: str = ""
    ) -> StagedLoad:
        source_coverage = Coverage.of(self.warehouse, self.source)
        if self.source.name not in staged and not (
            source_coverage and source_coverage.includes(period)
        ):
            raise ValueError(
                f"{self.table.name} cannot load {period} before {self.source.name} has"
            )
        return self._fed(staged, [period]).stage_period(period, staged, step)

    def _fed(self, staged: StagedLoads, periods: list[Period] | None) -> Loader:
        source_load = staged.get(self.source.name)
        return self.over(
            source_load.rows
            if source_load
            else self.warehouse.read(self.source, periods)
        )


def restate_date_lists(
    warehouse: Warehouse, table: Table, spec: DateLists, late_activity: DataFrame
) -> DataFrame:
    """Return corrected rows for stored date list snapshots that are missing a date from ``late_activity``."""
    coverage = Coverage.of(warehouse, table)
    if not coverage:
        raise ValueError(f"{table.name} has not been loaded yet")
    in_range = late_activity.filter(coverage.counts(col("date")))
    restated = spec.restate(
        warehouse.read(table, [coverage.last]), in_range, coverage.last
    )
    return checkpoint(coverage.stored_snapshots(restated, "date"))


def refresh(
    loaders: Sequence[Loader],
    target: Period,
    backfill_through: Period | None = None,
    stop_after: tuple[str, Period] | None = None,
) -> None:
    """Refresh several tables in one warehouse up to ``target``, one period at a time.

    Missing tables are first backfilled through ``backfill_through`` (default: the target), but not past any existing
    table; existing tables resume from their last loaded period. Each period's writes are published atomically, so
    readers never see a partial period. An interrupted run is completed by the next run, which reuses the writes
    already staged for the unfinished period. ``stop_after``, a table name and a period, ends the run right after that
    write to simulate such an interruption.
    """
    warehouse = loaders[0].warehouse
    coverages = [Coverage.of(warehouse, loader.table) for loader in loaders]
    if missing := [
        loader for loader, coverage in zip(loaders, coverages) if not coverage
    ]:
        through = min(
            backfill_through or target,
            target,
            *(coverage.last for coverage in coverages if coverage),
        )
        step = f"through-{through}"
        warehouse.publish(
            *_stage_all(
                missing,
                lambda loader, staged: loader.stage_backfill(through, staged, step),
            )
        )
        log.info("backfilled through %s", through)

    def stage_period(loader: Loader, staged: StagedLoads) -> StagedLoad:
        return loader.stage_period(period, staged, str(period))

    period = min(loader.coverage.last for loader in loaders)
    while period < target:
        period = shift_period(period, 1)
        pending = [loader for loader in loaders if loader.coverage.last < period]
        writes = [(loader.table.name, period) for loader in pending]
        if stop_after in writes:
            _stage_all(pending[: writes.index(stop_after) + 1], stage_period)
            return
        warehouse.publish(*_stage_all(pending, stage_period))
        log.info("published %s", period)


def _stage_all(
    loaders: Sequence[Loader], stage_fn: Callable[[Loader, StagedLoads], StagedLoad]
) -> list[StagedLoad]:
    """Stage all base tables concurrently, then all derived tables."""
    staged: dict[str, StagedLoad] = {}
    for is_derived in (False, True):
        batch = [loader for loader in loaders if loader.is_derived == is_derived]
        loads = map_concurrently(
            loaders[0].warehouse.spark, lambda loader: stage_fn(loader, staged), batch
        )
        staged |= {load.table.name: load for load in loads}
    return list(staged.values())
