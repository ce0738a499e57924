"""Reports computed from daily user activity and activity bitmasks.

Windows run over one user's distinct days or one row per date, so partition sizes are bounded by the number of dates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    get,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    unix_date,
    when,
)

from tallyloom.functions.bits import active_days, digits, dates_to_bitmask
from tallyloom.plans.users.model import (
    BROWSER_LISTS,
    USER_BROWSER_KEY,
    get_leading_bit_date,
)

THIS_WEEK, PRIOR_WEEK = range(7), range(7, 14)

# Trailing window length in days for each active user metric, including the report date.
ACTIVE_WINDOWS = {"daily_active": 1, "weekly_active": 7, "monthly_active": 31}


def with_datelist_bitmask(
    snapshots: DataFrame, with_current_day: bool = False
) -> DataFrame:
    """Add ``datelist_int``, the date list as a bitmask, to ``user_devices_cumulated`` rows without a shuffle."""
    bitmask = dates_to_bitmask(
        col(BROWSER_LISTS.column), get_leading_bit_date(col("date"), with_current_day)
    )
    return snapshots.withColumn("datelist_int", bitmask)


def compute_activity_flags(bitmasks: DataFrame) -> DataFrame:
    """Return each user-browser bitmask, its binary string, and monthly (any bit) and weekly (latest 7 bits) flags."""
    bitmask = col("datelist_int")
    return bitmasks.select(
        *USER_BROWSER_KEY,
        bitmask,
        digits(bitmask).alias("days_active"),
        (active_days(bitmask) > 0).alias("dim_is_monthly_active"),
        (active_days(bitmask, THIS_WEEK) > 0).alias("dim_is_weekly_active"),
    )


def compute_bitmask_metrics(bitmasks: DataFrame) -> DataFrame:
    """Return each user's rolling bitmask with the active day counts and flags derived from it."""
    bitmask = col("datelist_int")
    return bitmasks.select(
        "user_id",
        bitmask,
        active_days(bitmask, THIS_WEEK).alias("days_7"),
        active_days(bitmask).alias("days_32"),
        (active_days(bitmask, range(1)) > 0).alias("is_daily_active"),
        (active_days(bitmask, PRIOR_WEEK) > 0).alias("was_active_prior_week"),
    )


def compute_growth_accounting(user_days: DataFrame) -> DataFrame:
    """Count all users to date as new, retained, resurrected, churned or stale, for each date with activity.

    Only active days are classified. Churned and stale counts are derived from the daily totals, which avoids
    generating rows for a user's inactive days.
    """
    gap = date_diff(
        "date", lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    )
    totals = (
        user_days.withColumn("gap", gap)
        .groupBy("date")
        .agg(
            count_if(isnull("gap")).alias("new_users"),
            count_if(col("gap") == 1).alias("retained"),
            count_if(col("gap") > 1).alias("resurrected"),
            count("*").alias("active"),
        )
    )
    date_window = Window.orderBy(unix_date("date"))
    churned = coalesce(
        F.sum("active").over(date_window.rangeBetween(-1, -1)), lit(0)
    ) - col("retained")
    stale = F.sum("new_users").over(date_window) - col("active") - churned
    return totals.withColumns({"churned": churned, "stale": stale}).drop("active")


def compute_retention_cohorts(user_days: DataFrame) -> DataFrame:
    """Compute the retention rate by cohort (first active date) and days since that date."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        user_days.withColumn(
            "cohort_date", F.min("date").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", date_diff("date", "cohort_date").alias("days_since"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_date",
            "days_since",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def count_rolling_active_users(
    activity: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts per browser and date.

    Only a user's latest active day counts on any date, so a sum can replace a distinct count. Active days are
    aggregated by the interval in which they remain the latest, and only those aggregates are exploded into dates.
    """
    lookback_days = max(ACTIVE_WINDOWS.values()) - 1
    date_lists = BROWSER_LISTS.collect(
        activity.filter(
            col("date").between(first_day - timedelta(lookback_days), last_day)
        )
    )
    next_active = get(BROWSER_LISTS.column, col("position") + 1)
    interval_end = least(
        next_active - 1, col("active_day") + lookback_days, lit(last_day)
    )
    interval_counts = (
        date_lists.select(
            "*", posexplode(BROWSER_LISTS.column).alias("position", "active_day")
        )
        .groupBy("browser_type", "active_day", interval_end.alias("latest_until"))
        .count()
    )
    age = date_diff("date", "active_day")
    counts = [
        F.sum(when(age < n, col("count")).otherwise(0)).alias(name)
        for name, n in ACTIVE_WINDOWS.items()
    ]
    exploded = interval_counts.withColumn(
        "date", explode(sequence("active_day", "latest_until"))
    )
    return (
        exploded.filter(col("date") >= first_day)
        .groupBy("browser_type", "date")
        .agg(*counts)
    )
