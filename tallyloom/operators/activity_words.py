"""Rolling activity bitmasks that encode an entity's last 32 days in a single integer."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    date_add,
    explode,
    least,
    lit,
    sequence,
    shiftright,
)

from tallyloom.functions.bits import BITMASK_DAYS, day_bit


@dataclass(frozen=True)
class ActivityBitmasks:
    """A snapshot table whose bitmask ``column`` starts at the snapshot's ``date``; all-zero bitmasks are omitted.

    ``activity`` has the key columns and a ``date``, and may contain duplicates. Bitmasks are aggregated with bitwise
    OR, so each map task shuffles one fixed-size row per entity.
    """

    key: tuple[str, ...]
    column: str

    def snapshot(self, activity: DataFrame, as_of: date) -> DataFrame:
        """Compute the bitmasks for ``as_of`` directly from the activity in the 32 days ending on that date."""
        return self._combine(
            self._bits(activity, as_of - timedelta(BITMASK_DAYS - 1), as_of), as_of
        )

    def snapshots(self, activity: DataFrame, end_date: date) -> DataFrame:
        """Backfill daily bitmasks through ``end_date``. An active day sets one bit in each of 32 daily snapshots."""
        days = (
            activity.filter(col("date") <= end_date)
            .select(*self.key, col("date").alias("_day"))
            .distinct()
        )
        dates = sequence(
            "_day", least(date_add("_day", BITMASK_DAYS - 1), lit(end_date))
        )
        bitmask = bit_or(day_bit(col("_day"), col("date")))
        return (
            days.withColumn("date", explode(dates))
            .groupBy(*self.key, "date")
            .agg(bitmask.alias(self.column))
        )

    def advance(self, previous: DataFrame, activity: DataFrame, day: date) -> DataFrame:
        """Shift the ``previous`` day's bitmasks by one bit, and set the newest bit for entities active on ``day``."""
        shifted = previous.select(
            *self.key, shiftright(self.column, 1).alias(self.column)
        )
        return self._combine(
            shifted.filter(col(self.column) != 0).unionByName(
                self._bits(activity, day, day)
            ),
            day,
        )

    def _bits(self, activity: DataFrame, start_date: date, end_date: date) -> DataFrame:
        bit = day_bit(col("date"), lit(end_date))
        return activity.filter(col("date").between(start_date, end_date)).select(
            *self.key, bit.alias(self.column)
        )

    def _combine(self, bits: DataFrame, day: date) -> DataFrame:
        return (
            bits.groupBy(*self.key)
            .agg(bit_or(self.column).alias(self.column))
            .withColumn("date", lit(day))
        )
