"""Event dates and late-arrival detection for web events. Both are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

ALLOWED_DELAY = timedelta(hours=24)


def event_date() -> Column:
    """Return the event's calendar date, aliased as ``date``."""
    return col("event_time").cast("date").alias("date")


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether the event was loaded more than ``allowed_delay`` after ``event_time``; null if that is null."""
    return col("loaded_at") > col("event_time") + expr(
        f"INTERVAL {allowed_delay.total_seconds():.0f} SECONDS"
    )


def filter_late_events(
    events: DataFrame, loaded_after: datetime | None = None
) -> DataFrame:
    """Return late-arriving events. The optional ``loaded_after`` filter is pushed down to the scan."""
    if loaded_after:
        events = events.filter(
            col("loaded_at") > lit(loaded_after.isoformat()).cast("timestamp_ntz")
        )
    return events.filter(is_late())
