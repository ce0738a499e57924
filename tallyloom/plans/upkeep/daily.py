"""Maintenance of the host and user activity tables: daily refresh and repair for late-arriving events."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, explode, lit, sequence

from tallyloom.concurrency import map_concurrently
from tallyloom.functions.event_time import filter_late_events
from tallyloom.plans.hosts import jobs as host_jobs
from tallyloom.plans.hosts.model import (
    HOST_ACTIVITY_REDUCED,
    HOST_ARRAYS,
    HOST_CUMULATED,
    HOST_LISTS,
    daily_metrics_to_events,
)
from tallyloom.plans.loaders import Coverage, Loader, refresh
from tallyloom.plans.periods import FIRST_DAY
from tallyloom.plans.upkeep.purge import exclude_purged_users
from tallyloom.plans.users import jobs as user_jobs
from tallyloom.plans.users.model import (
    BROWSER_LISTS,
    USER_DEVICE_DAYS,
    USER_DEVICES_CUMULATED,
)
from tallyloom.sources.raw import read_sources
from tallyloom.sources.scratch import scratch_scope
from tallyloom.sources.warehouse import Table, Warehouse

# Intermediate tables derived from the events, partitioned by day and kept in scratch space until the refresh ends.
PENDING_HOST_METRICS = Table(
    "due_host_metrics",
    "date DATE, host STRING, daily_hits BIGINT, daily_unique_visitors BIGINT",
    partition="date",
    gather=True,
)
PENDING_DEVICE_DAYS = replace(USER_DEVICE_DAYS, name="due_device_days", key=())


def refresh_activity(
    spark: SparkSession,
    sources: str,
    output: str,
    target_day: date,
    backfill_through: date | None = None,
    first_day: date = FIRST_DAY,
    stop_after: tuple[str, date] | None = None,
    keep_versions: int | None = None,
) -> None:
    """Entry point: refresh the four activity tables in ``output`` from their current state through ``target_day``."""
    warehouse = Warehouse(spark, output, keep_versions)
    loaders = build_activity_loaders(
        warehouse, *_read_events_and_devices(warehouse, sources), first_day
    )
    with scratch_scope():
        loaders = _with_shared_scans(
            loaders, target_day, min(backfill_through or target_day, target_day)
        )
        refresh(loaders, target_day, backfill_through, stop_after)


def build_activity_loaders(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    first_day: date = FIRST_DAY,
) -> list[Loader]:
    """Return the loaders for the four activity tables in dependency order."""
    return [
        host_jobs.lists_loader(warehouse, events, first_day),
        user_jobs.build_device_days_loader(warehouse, events, devices),
        user_jobs.build_lists_from_days_loader(warehouse, first_day),
        host_jobs.arrays_loader(warehouse, events, first_day),
    ]


def _with_shared_scans(
    loaders: Sequence[Loader], target_day: date, backfill_through: date
) -> list[Loader]:
    """Return activity loaders that scan the events once for hosts and once for users, however many days are pending.

    Rows needed by multiple loads are materialized eagerly and partitioned by day, so each load reads only its own days.
    """
    host_lists_loader, device_days_loader, user_lists_loader, arrays_loader = loaders
    warehouse = arrays_loader.warehouse
    scratch = Warehouse.scratch(warehouse.spark)

    def materialize_if_reused(
        table: Table, df: DataFrame, *consumers: Loader
    ) -> DataFrame:
        coverages = [Coverage.of(warehouse, consumer.table) for consumer in consumers]
        watermarks = [
            coverage.last if coverage else backfill_through for coverage in coverages
        ]
        num_backfills = coverages.count(None)
        num_increments = sum(
            max((target_day - watermark).days, 0) for watermark in watermarks
        )
        if num_backfills + num_increments <= 1:
            return df
        day = col(table.partition)
        pending_rows = df if num_backfills else df.filter(day > min(watermarks))
        return scratch.write(table, pending_rows.filter(day <= target_day))

    scans = [
        lambda: materialize_if_reused(
            PENDING_HOST_METRICS, arrays_loader.daily, host_lists_loader, arrays_loader
        ),
        lambda: materialize_if_reused(
            PENDING_DEVICE_DAYS, device_days_loader.rows, device_days_loader
        ),
    ]
    metrics, device_days = map_concurrently(warehouse.spark, call, scans)
    return [
        host_jobs.lists_loader(
            warehouse, daily_metrics_to_events(metrics), host_lists_loader.since
        ),
        replace(device_days_loader, rows=device_days),
        user_lists_loader,
        replace(arrays_loader, daily=metrics),
    ]


def repair_activity(
    spark: SparkSession, sources: str, output: str, loaded_after: datetime | None = None
) -> None:
    """Entry point: merge late events, optionally only those ``loaded_after`` a time, into all stored activity tables at once."""
    warehouse = Warehouse(spark, output)
    events, devices = _read_events_and_devices(warehouse, sources)
    host_loads, _ = host_jobs.stage_repair(warehouse, events, loaded_after)
    user_loads, _ = user_jobs.stage_repair(
        warehouse, filter_late_events(events, loaded_after), devices
    )
    warehouse.publish(*host_loads, *user_loads)


def _read_events_and_devices(
    warehouse: Warehouse, sources: str
) -> tuple[DataFrame, DataFrame]:
    events, devices = read_sources(warehouse.spark, sources, "web_events", "devices")
    return exclude_purged_users(warehouse, events), devices


def build_daily_summary(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Summarize the stored tables by date: known and active hosts and user-browser pairs, hits, and host visitors."""

    def read_activity_flags(table: Table, dates_column: str, suffix: str) -> DataFrame:
        is_active = (
            (array_max(dates_column) == col("date"))
            .cast("int")
            .alias(f"active_{suffix}")
        )
        return warehouse.read(table).select(
            "date", lit(1).alias(f"known_{suffix}"), is_active
        )

    traffic = HOST_ARRAYS.to_daily(warehouse.read(HOST_ACTIVITY_REDUCED))
    summary_inputs = [
        warehouse.spark.range(1).select(
            explode(sequence(lit(first_day), lit(last_day))).alias("date")
        ),
        read_activity_flags(HOST_CUMULATED, HOST_LISTS.column, "hosts"),
        read_activity_flags(USER_DEVICES_CUMULATED, BROWSER_LISTS.column, "pairs"),
        traffic.selectExpr(
            "date",
            "bigint(daily_hits) AS hits",
            "bigint(daily_unique_visitors) AS host_visitors",
        ),
    ]
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_inputs
    )
    totals = (
        coalesce(F.sum(column), lit(0)).alias(column)
        for column in counts.drop("date").columns
    )
    return (
        counts.filter(col("date").between(first_day, last_day))
        .groupBy("date")
        .agg(*totals)
    )
