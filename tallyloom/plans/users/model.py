"""User table definitions and transformations that derive daily activity from web events.

Events are always pre-aggregated by user and device before joining to ``devices``, so a crawler's device contributes
only a few rows and does not skew the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit

from tallyloom.functions.bits import day_bit
from tallyloom.functions.event_time import event_date
from tallyloom.operators.activity_words import ActivityBitmasks
from tallyloom.operators.date_lists import DateLists
from tallyloom.sources.warehouse import Table

USER_BROWSER_KEY = ("user_id", "browser_type")

USER_DEVICE_DAYS = Table(
    "user_device_days",
    "user_id STRING, browser_type STRING, event_time DATE, row_num INT",
    key=(*USER_BROWSER_KEY, "event_time"),
    partition="event_time",
    gather=True,
)
USER_DEVICES_CUMULATED = Table(
    "user_devices_cumulated",
    "user_id STRING, browser_type STRING, device_activity_datelist ARRAY<DATE>, date DATE",
    key=(*USER_BROWSER_KEY, "date"),
    partition="date",
)
USER_ACTIVITY_WORDS = Table(
    "user_activity_words",
    "user_id BIGINT, datelist_int BIGINT, date DATE",
    key=("user_id", "date"),
    partition="date",
)
PURGED_USERS = Table("purged_users", "user_id BIGINT", key=("user_id",))

BROWSER_LISTS = DateLists(USER_BROWSER_KEY, "device_activity_datelist")
USER_BITMASKS = ActivityBitmasks(("user_id",), "datelist_int")


def get_user_events(events: DataFrame) -> DataFrame:
    """Select the user, device and ``date`` of events with a non-null user ID and event time."""
    return events.filter("user_id IS NOT NULL AND event_time IS NOT NULL").select(
        "user_id", "device_id", event_date()
    )


def user_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active ``date``, across all hosts and devices."""
    return get_user_events(events).select("user_id", "date").distinct()


def map_devices_to_browsers(per_device: DataFrame, devices: DataFrame) -> DataFrame:
    """Replace ``device_id`` with one row per distinct browser of that device, and cast ``user_id`` to string."""
    browsers = (
        devices.filter("browser_type IS NOT NULL")
        .select("device_id", "browser_type")
        .distinct()
    )
    joined = per_device.join(browsers, "device_id").drop("device_id")
    return joined.withColumn("user_id", col("user_id").cast("string"))


def get_browser_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return user, browser and active ``date``, repeated for each of the user's devices with that browser."""
    return map_devices_to_browsers(get_user_events(events).distinct(), devices)


def build_device_days(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Build the ``user_device_days`` rows, deduplicated by user, browser and day."""
    activity = get_browser_activity(events, devices).select(
        *USER_BROWSER_KEY, col("date").alias("event_time")
    )
    return activity.distinct().withColumn("row_num", lit(1))


def first_seen(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the earliest active date for each user and browser."""
    per_device = (
        get_user_events(events)
        .groupBy("user_id", "device_id")
        .agg(F.min("date").alias("date"))
    )
    return (
        map_devices_to_browsers(per_device, devices)
        .groupBy(*USER_BROWSER_KEY)
        .agg(F.min("date").alias("first_seen"))
    )


def get_leading_bit_date(as_of: Column, with_current_day: bool) -> Column:
    """Return the date of a bitmask's most significant bit: ``as_of`` if ``with_current_day``, else the day before."""
    return as_of if with_current_day else as_of - 1


def build_browser_bitmasks(
    events: DataFrame,
    devices: DataFrame,
    first_day: date,
    as_of: date,
    with_current_day: bool = False,
) -> DataFrame:
    """Build a bitmask per user and browser active from ``first_day`` to ``as_of``, without collecting date lists."""
    bit = day_bit(col("date"), get_leading_bit_date(lit(as_of), with_current_day))
    events_in_range = get_user_events(events).filter(
        col("date").between(first_day, as_of)
    )
    per_device = events_in_range.groupBy("user_id", "device_id").agg(
        bit_or(bit).alias("word")
    )
    return (
        map_devices_to_browsers(per_device, devices)
        .groupBy(*USER_BROWSER_KEY)
        .agg(bit_or("word").alias("datelist_int"))
    )
