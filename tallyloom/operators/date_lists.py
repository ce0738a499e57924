"""Date lists: an ascending array of active dates for each entity."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tallyloom.operators.cumulative import CumulativeSpec


@dataclass(frozen=True)
class DateLists:
    """A cumulative table with one snapshot per entity and ``date``, whose array ``column`` lists the active days.

    ``activity`` has the key columns and a ``date``, and may contain duplicates. Map-side aggregation reduces each
    entity to its distinct days before the shuffle, so even a hot key costs at most one array element per calendar day.
    """

    key: tuple[str, ...]
    column: str

    def collect(self, activity: DataFrame) -> DataFrame:
        """Return one row per entity with a sorted array of its distinct active days."""
        return activity.groupBy(*self.key).agg(
            sort_array(collect_set("date")).alias(self.column)
        )

    def snapshot(self, activity: DataFrame, as_of: date) -> DataFrame:
        """Compute the snapshot for ``as_of`` directly from all activity through that date."""
        return self.collect(activity.filter(col("date") <= as_of)).withColumn(
            "date", lit(as_of)
        )

    def snapshots(self, activity: DataFrame, end_date: date) -> DataFrame:
        """Backfill every snapshot from each entity's first active day through ``end_date`` in a single shuffle."""
        return self._unroll(self.snapshot(activity, end_date).drop("date"), end_date)

    def advance(self, previous: DataFrame, activity: DataFrame, day: date) -> DataFrame:
        """Compute the snapshot for ``day`` incrementally from the ``previous`` one and that day's activity."""
        daily = (
            activity.select(*self.key, "date")
            .distinct()
            .withColumn(self.column, array("date"))
        )
        return (
            CumulativeSpec(self.key, "date", appended=(self.column,))
            .advance(previous, daily, day)
            .drop("is_active")
        )

    def restate(
        self, latest_snapshot: DataFrame, late_activity: DataFrame, end_date: date
    ) -> DataFrame:
        """Return a corrected version of each snapshot that is missing a day from ``late_activity``.

        ``latest_snapshot``, stored for ``end_date``, contains every known day, so no other snapshot is read.
        ``added_days`` counts a row's new days, and ``action`` marks the row as an ``insert`` or an ``update``.
        """
        late_days = self.snapshot(late_activity, end_date).select(
            *self.key, col(self.column).alias("_late")
        )
        known_days = coalesce(self.column, array().cast("array<date>"))
        date_lists = late_days.join(latest_snapshot, list(self.key), "left").select(
            *self.key,
            sort_array(array_union(known_days, "_late")).alias(self.column),
            array_except("_late", known_days).alias("_missed"),
        )
        action = when(col("added_days") == size(self.column), "insert").otherwise(
            "update"
        )
        return (
            self._unroll(date_lists.filter(size("_missed") > 0), end_date)
            .withColumn(
                "added_days", size(F.filter("_missed", lambda day: day <= col("date")))
            )
            .filter("added_days > 0")
            .select(
                *self.key, "date", action.alias("action"), "added_days", self.column
            )
        )

    def _unroll(self, date_lists: DataFrame, end_date: date) -> DataFrame:
        """Explode date lists into daily snapshots. Each list prefix is valid until the next active day."""
        days = col(self.column)
        valid_until = coalesce(get(days, col("_index") + 1) - 1, lit(end_date))
        return (
            date_lists.select("*", posexplode(days).alias("_index", "_day"))
            .withColumns(
                {
                    self.column: F.slice(days, 1, col("_index") + 1),
                    "_until": valid_until,
                }
            )
            .select(
                *date_lists.columns, explode(sequence("_day", "_until")).alias("date")
            )
        )
