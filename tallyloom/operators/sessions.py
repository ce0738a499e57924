"""Sessionization of events by inactivity gap, with sessions represented as mergeable intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, hour, minute, when


def build_partial_sessions(
    events: DataFrame, key_cols: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Aggregate events into ``session_start``, ``session_end`` and ``hits`` per key and time bucket.

    Buckets are as wide as the inactivity gap, so all events in a bucket belong to the same session. Even a hot key
    produces at most one row per bucket.
    """
    time_bucket = floor((hour(time_col) * 60 + minute(time_col)) / gap_minutes).alias(
        "_slot"
    )
    return (
        events.groupBy(*key_cols, col(time_col).cast("date").alias("_day"), time_bucket)
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("hits"),
        )
        .drop("_day", "_slot")
    )


def merge_sessions(
    intervals: DataFrame, key_cols: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge each key's partial or existing sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*key_cols).orderBy("session_start", "session_end")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = col("session_start") <= max_prior_end + expr(
        f"INTERVAL {gap_minutes:d} MINUTES"
    )
    return (
        intervals.withColumn(
            "_opens", when(same_session, None).otherwise(col("session_start"))
        )
        .withColumn("session_start", F.max("_opens").over(window))
        .groupBy(*key_cols, "session_start")
        .agg(F.max("session_end").alias("session_end"), F.sum("hits").alias("hits"))
    )
