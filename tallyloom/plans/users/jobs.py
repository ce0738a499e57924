"""Jobs that load and maintain the warehouse's user tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from tallyloom.plans.loaders import (
    Coverage,
    DerivedLoader,
    DistinctRowsLoader,
    SnapshotLoader,
    restate_date_lists,
)
from tallyloom.plans.periods import FIRST_DEVICE_DAY
from tallyloom.plans.users import model
from tallyloom.plans.users.model import (
    BROWSER_LISTS,
    USER_ACTIVITY_WORDS,
    USER_DEVICE_DAYS,
    USER_DEVICES_CUMULATED,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import StagedLoad, Warehouse


def stage_device_days(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame
) -> StagedLoad:
    """Stage a full load of ``user_device_days`` from ``events``. Daily refreshes resume after the latest date."""
    load = warehouse.stage(
        USER_DEVICE_DAYS,
        model.build_device_days(events, devices),
        marks={USER_DEVICE_DAYS.name: None},
    )
    if not load.partitions:
        return load
    return replace(
        load,
        marks=Coverage(None, date.fromisoformat(load.partitions[-1])).as_marks(
            USER_DEVICE_DAYS
        ),
    )


def load_device_days(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame
) -> DataFrame:
    """Overwrite ``user_device_days`` with a full load from ``events`` and return its rows."""
    load = stage_device_days(warehouse, events, devices)
    warehouse.publish(load)
    return load.rows


def build_device_days_loader(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame
) -> DistinctRowsLoader:
    """Build the ``user_device_days`` loader."""
    return DistinctRowsLoader(
        warehouse, USER_DEVICE_DAYS, model.build_device_days(events, devices)
    )


def build_lists_loader(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    first_day: date = FIRST_DEVICE_DAY,
) -> SnapshotLoader:
    """Build a ``user_devices_cumulated`` loader that reads raw events from ``first_day`` onward."""
    return _build_lists_loader_from_activity(
        warehouse, model.get_browser_activity(events, devices), first_day
    )


def build_lists_from_days_loader(
    warehouse: Warehouse, first_day: date = FIRST_DEVICE_DAY
) -> DerivedLoader:
    """Build a ``user_devices_cumulated`` loader that reads ``user_device_days`` from ``first_day`` onward."""

    def build_loader(device_days: DataFrame) -> SnapshotLoader:
        return _build_lists_loader_from_activity(
            warehouse, device_days.withColumnRenamed("event_time", "date"), first_day
        )

    return DerivedLoader(
        warehouse, USER_DEVICES_CUMULATED, USER_DEVICE_DAYS, build_loader
    )


def _build_lists_loader_from_activity(
    warehouse: Warehouse, activity: DataFrame, first_day: date
) -> SnapshotLoader:
    activity_in_range = activity.filter(col("date") >= first_day)
    return SnapshotLoader(
        warehouse,
        USER_DEVICES_CUMULATED,
        BROWSER_LISTS,
        activity_in_range,
        since=first_day,
    )


def build_bitmask_loader(warehouse: Warehouse, events: DataFrame) -> SnapshotLoader:
    """Build the ``user_activity_words`` loader."""
    return SnapshotLoader(
        warehouse,
        USER_ACTIVITY_WORDS,
        model.USER_BITMASKS,
        model.get_user_events(events),
    )


def stage_new_days(warehouse: Warehouse, device_days: DataFrame) -> StagedLoad:
    """Stage an append of the materialized ``device_days`` rows that are not already in ``user_device_days``."""
    existing = warehouse.read(
        USER_DEVICE_DAYS, warehouse.touched_partitions(USER_DEVICE_DAYS, device_days)
    )
    return warehouse.stage(
        USER_DEVICE_DAYS,
        device_days.join(existing, list(USER_DEVICE_DAYS.key), "left_anti"),
        replaces=[],
    )


def stage_repair(
    warehouse: Warehouse, late_events: DataFrame, devices: DataFrame
) -> tuple[list[StagedLoad], DataFrame | None]:
    """Stage updates to existing user tables from ``late_events``; return the loads and any restated date list rows.

    A missing day also affects every later snapshot. Activity that is already loaded has no effect, so the repair is
    idempotent.
    """
    late_days = materialize(model.build_device_days(late_events, devices))
    loads = []
    restated = None
    if warehouse.holds(USER_DEVICE_DAYS):
        coverage = Coverage.of(warehouse, USER_DEVICE_DAYS)
        loads.append(
            stage_new_days(
                warehouse,
                (
                    late_days.filter(coverage.counts(col("event_time")))
                    if coverage
                    else late_days
                ),
            )
        )
    if warehouse.holds(USER_DEVICES_CUMULATED):
        activity = late_days.withColumnRenamed("event_time", "date")
        restated = restate_date_lists(
            warehouse, USER_DEVICES_CUMULATED, BROWSER_LISTS, activity
        )
        loads.append(warehouse.stage_upsert(USER_DEVICES_CUMULATED, restated))
    if warehouse.holds(USER_ACTIVITY_WORDS):
        loads.append(_stage_late_bitmasks(build_bitmask_loader(warehouse, late_events)))
    return loads, restated


def _stage_late_bitmasks(loader: SnapshotLoader) -> StagedLoad:
    coverage = loader.coverage
    bitmask_col = loader.shape.column
    late_bitmasks = materialize(
        coverage.stored_snapshots(
            loader.shape.snapshots(loader.activity, coverage.last), "date"
        )
    )

    def merge_bitmasks(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(late_bitmasks)
            .groupBy(*loader.table.key)
            .agg(bit_or(bitmask_col).alias(bitmask_col))
        )

    return loader.warehouse.stage_merge(loader.table, late_bitmasks, merge_bitmasks)


def repair_lists(
    warehouse: Warehouse, late_events: DataFrame, devices: DataFrame
) -> DataFrame | None:
    """Publish the ``stage_repair`` loads and return the restated ``user_devices_cumulated`` rows, if it exists."""
    loads, restated = stage_repair(warehouse, late_events, devices)
    warehouse.publish(*loads)
    return restated
