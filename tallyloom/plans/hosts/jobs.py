"""Jobs that maintain the host tables in a warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    date_add,
    isnull,
    map_keys,
    trunc,
    when,
)

from tallyloom.functions.event_time import filter_late_events
from tallyloom.operators.month_arrays import days_in_month
from tallyloom.plans.hosts.model import (
    HOST_ACTIVITY_REDUCED,
    HOST_ARRAYS,
    HOST_CUMULATED,
    HOST_LISTS,
    daily_metrics,
    get_host_days,
    get_host_events,
)
from tallyloom.plans.loaders import (
    Coverage,
    MonthArrayLoader,
    SnapshotLoader,
    restate_date_lists,
)
from tallyloom.plans.periods import FIRST_DAY
from tallyloom.sources.scratch import checkpoint, materialize
from tallyloom.sources.warehouse import StagedLoad, Warehouse

# Progress marker holding the latest date of a load whose arrays are padded to month end.
WHOLE_MONTHS_MARKER = f"{HOST_ACTIVITY_REDUCED.name}.whole_months"


def lists_loader(
    warehouse: Warehouse, events: DataFrame, first_day: date = FIRST_DAY
) -> SnapshotLoader:
    """Build the ``host_cumulated`` loader for activity from ``first_day`` onward."""
    activity = get_host_days(events).filter(col("date") >= first_day)
    return SnapshotLoader(
        warehouse, HOST_CUMULATED, HOST_LISTS, activity, since=first_day
    )


def arrays_loader(
    warehouse: Warehouse, events: DataFrame, first_day: date | None = None
) -> MonthArrayLoader:
    """Build the ``host_activity_reduced`` loader, excluding events before ``first_day`` if given."""
    daily = daily_metrics(events)
    if first_day:
        daily = daily.filter(col("date") >= first_day)
    return MonthArrayLoader(
        warehouse, HOST_ACTIVITY_REDUCED, HOST_ARRAYS, daily, since=first_day
    )


def stage_arrays(
    warehouse: Warehouse, events: DataFrame, whole_months: bool = False
) -> StagedLoad:
    """Stage ``host_activity_reduced`` from all ``events``. A daily refresh resumes after the latest event date.

    Each month's arrays end at its latest event date across all hosts or, with ``whole_months``, at its last
    calendar day.
    """
    monthly = checkpoint(HOST_ARRAYS.by_month(daily_metrics(events)))
    lengths = monthly.groupBy("month").agg(
        F.max(array_max(map_keys("days"))).alias("length")
    )
    # One row per calendar month, so the broadcast is bounded.
    with_lengths = monthly.join(broadcast(lengths), "month")
    rows = HOST_ARRAYS.spread(
        with_lengths, days_in_month() if whole_months else col("length")
    )
    (max_date,) = monthly.agg(
        F.max(date_add("month", array_max(map_keys("days")) - 1))
    ).first()
    markers = (
        Coverage(None, max_date).as_marks(HOST_ACTIVITY_REDUCED)
        if max_date
        else {HOST_ACTIVITY_REDUCED.name: None}
    )
    return warehouse.stage(
        HOST_ACTIVITY_REDUCED,
        rows,
        marks={**markers, WHOLE_MONTHS_MARKER: whole_months and str(max_date)},
    )


def rebuild_arrays(
    warehouse: Warehouse, events: DataFrame, whole_months: bool = False
) -> DataFrame:
    """Publish the load from ``stage_arrays`` and return its rows."""
    load = stage_arrays(warehouse, events, whole_months)
    warehouse.publish(load)
    return load.rows


def get_array_coverage(warehouse: Warehouse) -> Coverage:
    """Return the date range of ``host_activity_reduced``; unbounded if it was last loaded in whole months."""
    coverage = Coverage.of(warehouse, HOST_ACTIVITY_REDUCED)
    return (
        coverage
        if coverage and warehouse.mark(WHOLE_MONTHS_MARKER) != str(coverage.last)
        else Coverage(None, date.max)
    )


def recompute_daily_metrics(
    events: DataFrame, host_dates: DataFrame, folded: bool = False
) -> DataFrame:
    """Add hit and unique visitor counts to each host and ``date`` in ``host_dates``, defaulting to 0.

    Only that date range is scanned, and only matching hosts' events reach the distinct count. Set ``folded`` for the
    output of ``preaggregate_events``: it needs no distinct count and is aggregated map-side, even for a skewed host.
    """
    join_keys = ["date", "host"]
    min_date, max_date = host_dates.agg(F.min("date"), F.max("date")).first()
    filtered_events = get_host_events(events).filter(
        col("date").between(min_date, max_date)
    )
    if not folded:
        filtered_events = filtered_events.join(host_dates, join_keys, "left_semi")
    metrics = daily_metrics(filtered_events.drop("date"), folded=folded)
    return host_dates.join(metrics, join_keys, "left").fillna(
        0, [*HOST_ARRAYS.arrays.values()]
    )


def stage_repair(
    warehouse: Warehouse, events: DataFrame, loaded_after: datetime | None = None
) -> tuple[list[StagedLoad], DataFrame]:
    """Stage late-event corrections to the existing host tables; return the loads and the repaired monthly rows.

    Only events loaded after ``loaded_after`` are checked for lateness. Unique visitors are not additive, so ``events``
    must contain all events for the affected days. Months without a late event are neither read nor rewritten.
    """
    late_hits = (
        get_host_events(filter_late_events(events, loaded_after))
        .groupBy("date", "host")
        .count()
    )
    late_hits = materialize(late_hits.withColumnRenamed("count", "late_hits"))
    join_keys = list(HOST_ACTIVITY_REDUCED.key)
    coverage = get_array_coverage(warehouse)
    in_range = late_hits.filter(coverage.counts(col("date")))
    months = warehouse.touched_partitions(
        HOST_ACTIVITY_REDUCED, in_range.select(trunc("date", "month").alias("month"))
    )
    affected = HOST_ARRAYS.by_month(
        recompute_daily_metrics(events, in_range), F.sum("late_hits").alias("late_hits")
    )
    joined = affected.join(
        warehouse.read(HOST_ACTIVITY_REDUCED, months), join_keys, "left"
    ).withColumn("action", when(isnull("hit_array"), "insert").otherwise("update"))
    repaired = checkpoint(HOST_ARRAYS.spread(joined, days_in_month(coverage.last)))
    loads = (
        [warehouse.stage_upsert(HOST_ACTIVITY_REDUCED, repaired)]
        if warehouse.holds(HOST_ACTIVITY_REDUCED)
        else []
    )
    if warehouse.holds(HOST_CUMULATED):
        restated = restate_date_lists(warehouse, HOST_CUMULATED, HOST_LISTS, late_hits)
        loads.append(warehouse.stage_upsert(HOST_CUMULATED, restated))
    return loads, repaired.select(
        *join_keys, "action", "late_hits", *HOST_ARRAYS.arrays
    )


def repair_arrays(
    warehouse: Warehouse, events: DataFrame, loaded_after: datetime | None = None
) -> DataFrame:
    """Publish the ``stage_repair`` loads and return the monthly rows; ``action`` is ``insert`` or ``update``."""
    loads, repaired = stage_repair(warehouse, events, loaded_after)
    warehouse.publish(*loads)
    return repaired
