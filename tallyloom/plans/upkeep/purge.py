"""Purge users from the activity tables, for example to remove crawlers or handle deletion requests."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    size,
    struct,
)

from tallyloom.concurrency import map_concurrently
from tallyloom.plans.hosts.jobs import get_array_coverage, recompute_daily_metrics
from tallyloom.plans.hosts.model import (
    HOST_ACTIVITY_REDUCED,
    HOST_ARRAYS,
    HOST_CUMULATED,
    HOST_LISTS,
    preaggregate_events,
    get_host_days,
)
from tallyloom.plans.users.model import (
    PURGED_USERS,
    USER_ACTIVITY_WORDS,
    USER_DEVICE_DAYS,
    USER_DEVICES_CUMULATED,
)
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import materialize, release
from tallyloom.sources.warehouse import StagedLoad, Table, Warehouse

USER_TABLES = (USER_DEVICE_DAYS, USER_DEVICES_CUMULATED, USER_ACTIVITY_WORDS)
PURGED_TABLES = (*USER_TABLES, HOST_CUMULATED, HOST_ACTIVITY_REDUCED)


def exclude_purged_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Filter out events from users who have been purged from the warehouse."""
    return events.join(warehouse.read(PURGED_USERS), "user_id", "left_anti")


def purge_users(
    spark: SparkSession, sources: str, output: str, users: DataFrame
) -> DataFrame:
    """Entry point: rewrite the activity tables in ``output`` as if the ``user_id``s in ``users`` had no events.

    Returns the ``deleted``, ``updated`` and ``unchanged`` row counts per table and date. The IDs are recorded in
    ``purged_users`` so that later refreshes, repairs and purges exclude them. Superseded loads still contain the
    old rows until they are expired.
    """
    warehouse = Warehouse(spark, output)
    events = read_source(spark, sources, "web_events")
    before_dfs = [warehouse.read(table) for table in PURGED_TABLES]
    user_ids = users.select(col("user_id").cast("bigint")).dropna().distinct()
    user_ids = materialize(exclude_purged_users(warehouse, user_ids))
    rewritten_partitions = {}
    if not user_ids.isEmpty():
        loads = list(
            _stage_purge(warehouse, exclude_purged_users(warehouse, events), user_ids)
        )
        warehouse.publish(*loads)
        rewritten_partitions = {load.table.name: load.replaces for load in loads}
    changes = (
        _summarize_changes(
            table,
            before_df,
            warehouse.read(table),
            rewritten_partitions.get(table.name, []),
        )
        for table, before_df in zip(PURGED_TABLES, before_dfs)
    )
    return reduce(DataFrame.unionByName, changes)


def _stage_purge(
    warehouse: Warehouse, events: DataFrame, user_ids: DataFrame
) -> Iterator[StagedLoad]:
    """Stage the purge, rewriting only the partitions affected by the given users.

    Events are scanned once and pre-aggregated, so even a crawler adds only one row per host and day to each join.
    """
    visits = materialize(preaggregate_events(events))
    affected_host_days = materialize(
        get_host_days(visits.join(user_ids, "user_id", "left_semi"))
    )
    recomputed_metrics = materialize(
        recompute_daily_metrics(
            visits.join(user_ids, "user_id", "left_anti"),
            affected_host_days,
            folded=True,
        )
    )
    release(visits)

    def stage_table(table: Table) -> StagedLoad:
        if table is HOST_CUMULATED:
            return _stage_host_lists(
                warehouse, recomputed_metrics.filter("daily_hits = 0")
            )
        if table is HOST_ACTIVITY_REDUCED:
            return _stage_host_arrays(warehouse, recomputed_metrics)
        return _stage_user_deletes(warehouse, table, user_ids)

    yield warehouse.stage(PURGED_USERS, user_ids, replaces=[])
    yield from map_concurrently(
        warehouse.spark, stage_table, filter(warehouse.holds, PURGED_TABLES)
    )


def _stage_user_deletes(
    warehouse: Warehouse, table: Table, user_ids: DataFrame
) -> StagedLoad:
    user_ids = user_ids.select(col("user_id").cast(table.schema["user_id"].dataType))
    rows_to_delete = warehouse.read(table).join(user_ids, "user_id", "left_semi")
    return warehouse.stage_merge(
        table,
        rows_to_delete,
        lambda existing: existing.join(user_ids, "user_id", "left_anti"),
    )


def _stage_host_lists(
    warehouse: Warehouse, inactive_host_days: DataFrame
) -> StagedLoad:
    dates_column = HOST_LISTS.column
    dates_to_remove = HOST_LISTS.collect(inactive_host_days).withColumnRenamed(
        dates_column, "lost"
    )

    def remove_inactive_dates(existing: DataFrame) -> DataFrame:
        updated = existing.join(dates_to_remove, "host", "left").withColumn(
            dates_column, coalesce(array_except(dates_column, "lost"), dates_column)
        )
        return updated.filter(size(dates_column) > 0)

    affected_rows = (
        warehouse.read(HOST_CUMULATED)
        .join(dates_to_remove, "host")
        .filter(arrays_overlap(dates_column, "lost"))
    )
    return warehouse.stage_merge(HOST_CUMULATED, affected_rows, remove_inactive_dates)


def _stage_host_arrays(
    warehouse: Warehouse, recomputed_metrics: DataFrame
) -> StagedLoad:
    monthly_updates = HOST_ARRAYS.by_month(
        recomputed_metrics.filter(get_array_coverage(warehouse).counts(col("date")))
    )

    def apply_updates(existing: DataFrame) -> DataFrame:
        updated = HOST_ARRAYS.spread(
            existing.join(monthly_updates, list(HOST_ACTIVITY_REDUCED.key), "left"),
            size("hit_array"),
        )
        return updated.filter(array_max("hit_array") > 0)

    return warehouse.stage_merge(HOST_ACTIVITY_REDUCED, monthly_updates, apply_updates)


def _summarize_changes(
    table: Table,
    before_df: DataFrame,
    after_df: DataFrame,
    rewritten_partitions: Sequence[date],
) -> DataFrame:
    """Count row changes by date. Only ``rewritten_partitions`` are compared; the rest are unchanged and just counted."""
    day = col(table.partition).alias("date")
    is_rewritten = col(table.partition).isin(*rewritten_partitions)
    non_key_values = struct(*before_df.drop(*table.key).columns)
    old_rows = before_df.filter(is_rewritten).select(
        *table.key, non_key_values.alias("old")
    )
    new_rows = after_df.filter(is_rewritten).select(
        *table.key, non_key_values.alias("new")
    )
    compared = old_rows.join(new_rows, list(table.key), "left").select(
        day, (col("new") == col("old")).alias("is_same")
    )
    unchanged = before_df.filter(~is_rewritten).select(day, lit(True).alias("is_same"))
    by_date = compared.unionByName(unchanged).groupBy("date")
    counts = by_date.agg(
        count_if(isnull("is_same")).alias("deleted"),
        count_if(~col("is_same")).alias("updated"),
        count_if("is_same").alias("unchanged"),
    )
    return counts.select(lit(table.name).alias("table_name"), "*")
