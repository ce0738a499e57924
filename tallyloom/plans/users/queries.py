"""Run the user jobs and reports end to end from a source directory. Tables are written to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tallyloom.functions.event_time import is_late
from tallyloom.plans.loaders import refresh, shift_period
from tallyloom.plans.periods import (
    FIRST_DAY,
    FIRST_DEVICE_DAY,
    LAST_DAY,
    LAST_DEVICE_DAY,
)
from tallyloom.plans.users import identity, jobs, model, reports
from tallyloom.sources.raw import read_source, read_sources
from tallyloom.sources.warehouse import Warehouse


def _read_events_and_devices(spark: SparkSession, sources: str) -> list[DataFrame]:
    return read_sources(spark, sources, "web_events", "devices")


def device_days_load(spark: SparkSession, sources: str) -> DataFrame:
    """Load and return ``user_device_days``: activity deduplicated by user, browser and day."""
    return jobs.load_device_days(
        Warehouse.scratch(spark), *_read_events_and_devices(spark, sources)
    )


def device_days_refresh(
    spark: SparkSession, sources: str, target_day: date = LAST_DEVICE_DAY, days: int = 2
) -> DataFrame:
    """Seed ``user_device_days`` and its derived date lists, then incrementally load ``days`` days to ``target_day``.

    Returns the deduplicated table; ``listed_days`` is the size of the date list for that user, browser and day, if any.
    """
    warehouse = Warehouse.scratch(spark)
    days_loader = jobs.build_device_days_loader(
        warehouse, *_read_events_and_devices(spark, sources)
    )
    refresh(
        [days_loader, jobs.build_lists_from_days_loader(warehouse)],
        target_day,
        shift_period(target_day, -days),
    )
    list_sizes = warehouse.read(model.USER_DEVICES_CUMULATED).select(
        *model.USER_BROWSER_KEY,
        col("date").alias("event_time"),
        size(model.BROWSER_LISTS.column).alias("listed_days")
    )
    return warehouse.read(model.USER_DEVICE_DAYS).join(
        list_sizes, list(model.USER_DEVICE_DAYS.key), "left"
    )


def first_seen(spark: SparkSession, sources: str) -> DataFrame:
    """Return the all-time first-seen date for each user and browser."""
    return model.first_seen(*_read_events_and_devices(spark, sources))


def lists_backfill(
    spark: SparkSession, sources: str, through: date = LAST_DEVICE_DAY
) -> DataFrame:
    """Backfill and return ``user_devices_cumulated``: the cumulative active dates per user, browser and day."""
    return jobs.build_lists_loader(
        Warehouse.scratch(spark), *_read_events_and_devices(spark, sources)
    ).backfill(through)


def lists_increment(
    spark: SparkSession, sources: str, day: date = LAST_DEVICE_DAY
) -> DataFrame:
    """Seed the previous day's snapshot, incrementally load ``day``'s events, and return the new snapshot."""
    loader = jobs.build_lists_loader(
        Warehouse.scratch(spark), *_read_events_and_devices(spark, sources)
    )
    loader.seed(shift_period(day, -1))
    return loader.advance(day)


def lists_late_repair(
    spark: SparkSession, sources: str, through: date = LAST_DEVICE_DAY
) -> DataFrame:
    """Backfill snapshots from on-time events, apply late-arriving events, and return the restated rows."""
    warehouse, (events, devices) = Warehouse.scratch(spark), _read_events_and_devices(
        spark, sources
    )
    jobs.build_lists_loader(warehouse, events.filter(~is_late()), devices).backfill(
        through
    )
    return jobs.repair_lists(warehouse, events.filter(is_late()), devices)


def activity_bits(
    spark: SparkSession,
    sources: str,
    as_of: date = LAST_DAY,
    with_current_day: bool = False,
) -> DataFrame:
    """Compute a 32-bit activity bitmask and monthly and weekly active flags per user and browser from raw events."""
    bitmasks = model.build_browser_bitmasks(
        *_read_events_and_devices(spark, sources), FIRST_DAY, as_of, with_current_day
    )
    return reports.compute_activity_flags(bitmasks)


def list_bits(
    spark: SparkSession,
    sources: str,
    as_of: date = LAST_DAY,
    with_current_day: bool = False,
) -> DataFrame:
    """Compute activity bitmasks and flags per user and browser from one snapshot of the cumulative date lists."""
    activity = model.get_browser_activity(
        *_read_events_and_devices(spark, sources)
    ).filter(col("date") >= FIRST_DEVICE_DAY)
    return reports.compute_activity_flags(
        reports.with_datelist_bitmask(
            model.BROWSER_LISTS.snapshot(activity, as_of), with_current_day
        )
    )


def words_roll(spark: SparkSession, sources: str, day: date = LAST_DAY) -> DataFrame:
    """Seed the previous day's rolling user bitmasks, apply ``day``'s events, and return the result with metrics."""
    loader = jobs.build_bitmask_loader(
        Warehouse.scratch(spark), read_source(spark, sources, "web_events")
    )
    loader.seed(shift_period(day, -1))
    return reports.compute_bitmask_metrics(loader.advance(day))


def growth_accounting(spark: SparkSession, sources: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    return reports.compute_growth_accounting(
        model.user_days(read_source(spark, sources, "web_events"))
    )


def retention_cohorts(spark: SparkSession, sources: str) -> DataFrame:
    """Compute retention curves for cohorts defined by first active date."""
    return reports.compute_retention_cohorts(
        model.user_days(read_source(spark, sources, "web_events"))
    )


def rolling_active_users(
    spark: SparkSession,
    sources: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts per browser and date."""
    activity = model.get_browser_activity(*_read_events_and_devices(spark, sources))
    return reports.count_rolling_active_users(activity, first_day, last_day)


def identity_groups(spark: SparkSession, sources: str) -> DataFrame:
    """Resolve users into groups that are transitively connected by shared devices."""
    return identity.resolve_identity_groups(read_source(spark, sources, "web_events"))
