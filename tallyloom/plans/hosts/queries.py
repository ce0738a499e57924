"""End-to-end host jobs and reports over a source directory. Tables are written to a scratch warehouse."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.event_time import is_late
from tallyloom.operators.month_arrays import days_in_month
from tallyloom.plans.hosts import jobs, model, reports
from tallyloom.plans.loaders import shift_period
from tallyloom.plans.periods import FIRST_DAY, LAST_DAY
from tallyloom.sources.raw import read_source
from tallyloom.sources.warehouse import Warehouse


def _read_events(spark: SparkSession, sources: str) -> DataFrame:
    return read_source(spark, sources, "web_events")


def daily_metrics(spark: SparkSession, sources: str) -> DataFrame:
    """Compute hits and exact unique visitors for every host and day with an event."""
    return model.daily_metrics(_read_events(spark, sources))


def lists_backfill(
    spark: SparkSession, sources: str, through: date = LAST_DAY
) -> DataFrame:
    """Backfill and return ``host_cumulated``: the cumulative list of active dates per host and day."""
    return jobs.lists_loader(
        Warehouse.scratch(spark), _read_events(spark, sources)
    ).backfill(through)


def lists_increment(
    spark: SparkSession, sources: str, day: date = LAST_DAY
) -> DataFrame:
    """Seed the previous day's snapshot, load ``day`` incrementally, and return the new snapshot."""
    loader = jobs.lists_loader(Warehouse.scratch(spark), _read_events(spark, sources))
    loader.seed(shift_period(day, -1))
    return loader.advance(day)


def lists_snapshot(
    spark: SparkSession, sources: str, day: date = LAST_DAY
) -> DataFrame:
    """Return the date lists as of ``day``, ordered by host, without building earlier snapshots."""
    activity = model.get_host_days(_read_events(spark, sources)).filter(
        col("date") >= FIRST_DAY
    )
    return model.HOST_LISTS.snapshot(activity, day).orderBy("host")


def arrays_backfill(spark: SparkSession, sources: str) -> DataFrame:
    """Backfill and return ``host_activity_reduced``: arrays of daily hits and unique visitors per month and host."""
    return jobs.rebuild_arrays(Warehouse.scratch(spark), _read_events(spark, sources))


def arrays_upsert(spark: SparkSession, sources: str, day: date = LAST_DAY) -> DataFrame:
    """Backfill through the previous day, upsert ``day``, retry it, upsert the next day, and return the table."""
    loader = jobs.arrays_loader(Warehouse.scratch(spark), _read_events(spark, sources))
    loader.backfill(shift_period(day, -1))
    for load_date in (day, day, shift_period(day, 1)):
        loader.advance(load_date)
    return loader.warehouse.read(loader.table)


def arrays_late_repair(spark: SparkSession, sources: str) -> DataFrame:
    """Load the arrays from on-time events, correct them for late events, and return the repaired rows."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, sources)
    jobs.rebuild_arrays(warehouse, events.filter(~is_late()), whole_months=True)
    return jobs.repair_arrays(warehouse, events)


def activity_streaks(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each host's active date range, longest streak and longest inactivity gap over all events."""
    return reports.compute_activity_streaks(
        model.HOST_LISTS.collect(model.get_host_days(_read_events(spark, sources)))
    )


def arrays_daily_totals(spark: SparkSession, sources: str) -> DataFrame:
    """Compute daily totals across hosts from BIGINT monthly arrays, since FLOAT is exact only up to 2^24."""
    bigint_spec = replace(model.HOST_ARRAYS, element_type="bigint")
    return reports.compute_daily_totals(
        bigint_spec.build(
            model.daily_metrics(_read_events(spark, sources)), days_in_month()
        )
    )


def traffic_spikes(spark: SparkSession, sources: str) -> DataFrame:
    """Find days on which a host's hits far exceed its daily average for the previous week."""
    return reports.detect_traffic_spikes(
        model.daily_metrics(_read_events(spark, sources))
    )
