"""Host table definitions and daily metrics derived from web events. Hosts are compared without normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyloom.functions.event_time import event_date
from tallyloom.operators.date_lists import DateLists
from tallyloom.operators.month_arrays import MonthArrays
from tallyloom.sources.warehouse import Table

HOST_CUMULATED = Table(
    "host_cumulated",
    "host STRING, host_activity_datelist ARRAY<DATE>, date DATE",
    key=("host", "date"),
    partition="date",
)
HOST_ACTIVITY_REDUCED = Table(
    "host_activity_reduced",
    "month DATE, host STRING, hit_array ARRAY<FLOAT>, unique_visitors ARRAY<FLOAT>",
    key=("month", "host"),
    partition="month",
)

HOST_LISTS = DateLists(("host",), "host_activity_datelist")
HOST_ARRAYS = MonthArrays(
    ("host",), {"hit_array": "daily_hits", "unique_visitors": "daily_unique_visitors"}
)


def get_host_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null host and event time, and add their ``date``."""
    return events.filter("host IS NOT NULL AND event_time IS NOT NULL").select(
        "*", event_date()
    )


def get_host_days(events: DataFrame) -> DataFrame:
    """Return one row per host and active ``date``."""
    return get_host_events(events).select("host", "date").distinct()


def preaggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate events, including anonymous ones, to one row per host, user and day with a ``hits`` count."""
    visits = (
        get_host_events(events)
        .groupBy("date", "host", "user_id")
        .agg(count("*").alias("hits"))
    )
    return visits.withColumnRenamed("date", "event_time")


def daily_metrics(
    events: DataFrame, *extra_aggs: Column, folded: bool = False
) -> DataFrame:
    """Compute hits, exact unique visitors and any ``extra_aggs`` per day and host.

    Spark first groups by day, host and user, which distributes a skewed host and reduces a crawler to one row per task.
    Set ``folded`` if ``preaggregate_events`` has already done that grouping.
    """
    hits = F.sum("hits") if folded else count("*")
    visitors = count("user_id") if folded else count_distinct("user_id")
    by_day = get_host_events(events).groupBy("date", "host")
    return by_day.agg(
        hits.alias("daily_hits"), visitors.alias("daily_unique_visitors"), *extra_aggs
    )


def daily_metrics_to_events(daily: DataFrame) -> DataFrame:
    """Convert ``daily`` metrics to one event per host and day with hits, which is enough to build date lists."""
    return daily.filter("daily_hits > 0").select(
        "host", col("date").alias("event_time")
    )
