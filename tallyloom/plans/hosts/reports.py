"""Reports built from host date lists, monthly arrays and daily hits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count_if,
    date_diff,
    lit,
    size,
    trunc,
    unix_date,
)

from tallyloom.functions.streaks import streak_summary
from tallyloom.plans.hosts.model import HOST_ARRAYS, HOST_LISTS

BASELINE_DAYS = 7


def compute_activity_streaks(date_lists: DataFrame) -> DataFrame:
    """Compute the date range, longest activity streak and longest inactivity gap of each date list."""
    active_dates = col(HOST_LISTS.column)
    return date_lists.withColumn("summary", streak_summary(active_dates)).select(
        "host",
        array_min(active_dates).alias("first_day"),
        "summary.last_day",
        size(active_dates).alias("active_days"),
        "summary.longest_streak",
        "summary.streak_start",
        "summary.longest_gap",
    )


def compute_daily_totals(monthly_arrays: DataFrame) -> DataFrame:
    """Sum monthly arrays element-wise across hosts, returning one row per day up to each month's last hit."""
    month_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    return (
        HOST_ARRAYS.to_daily(monthly_arrays)
        .groupBy("date")
        .agg(
            F.sum(col("daily_hits").cast("bigint")).alias("hits"),
            F.sum(col("daily_unique_visitors").cast("bigint")).alias("host_visitors"),
            count_if(col("daily_hits") > 0).alias("active_hosts"),
        )
        .select(
            "*",
            F.sum("hits").over(month_window).alias("month_to_date_hits"),
            F.sum("hits")
            .over(month_window.rowsBetween(0, Window.unboundedFollowing))
            .alias("hits_to_come"),
        )
        .filter("hits_to_come > 0")
        .drop("hits_to_come")
    )


def detect_traffic_spikes(
    daily: DataFrame, factor: float = 3, min_hits: int = 20
) -> DataFrame:
    """Find days with hits above ``factor`` times the prior week's mean, for hosts with at least a week of history."""
    host_window = Window.partitionBy("host").orderBy(unix_date("date"))
    hits = col("daily_hits")
    with_baseline = daily.withColumns(
        {
            "earlier_hits": coalesce(
                F.sum(hits).over(host_window.rangeBetween(-BASELINE_DAYS, -1)), lit(0)
            ),
            "age": date_diff("date", F.min("date").over(host_window)),
        }
    )
    is_spike = (hits >= min_hits) & (
        hits * BASELINE_DAYS > col("earlier_hits") * factor
    )
    return with_baseline.filter(is_spike & (col("age") >= BASELINE_DAYS)).select(
        "host",
        "date",
        hits.alias("hits"),
        (col("earlier_hits") / BASELINE_DAYS).alias("baseline"),
    )
