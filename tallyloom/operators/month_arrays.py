"""Reduced fact tables: one row per month and entity, with an array of daily values for each measure."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    date_add,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    trunc,
    try_element_at,
)


def days_in_month(end_date: date = date.max) -> Column:
    """Return the number of days in the row's ``month``, up to and including ``end_date``."""
    return dayofmonth(least(last_day("month"), lit(end_date)))


@dataclass(frozen=True)
class MonthArrays:
    """Converts between daily rows (key, ``date`` and measures; one row per entity and day) and monthly arrays.

    ``arrays`` maps each array column to its daily measure. Values are indexed by day of month rather than appended,
    so a reprocessed, late-arriving or missing day cannot shift the other entries.
    """

    key: tuple[str, ...]
    arrays: dict[str, str]
    element_type: str = "float"

    def by_month(self, daily: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate by month and entity into a ``days`` map of measures (at most 31 entries), plus ``extra_aggs``."""
        entry = struct(dayofmonth("date"), struct(*self.arrays.values()))
        grouped = daily.groupBy(trunc("date", "month").alias("month"), *self.key)
        return grouped.agg(
            map_from_entries(collect_list(entry)).alias("days"), *extra_aggs
        )

    def build(self, daily: DataFrame, length: Column) -> DataFrame:
        """Build arrays of ``length`` entries (an expression over ``month``), filling missing days with 0."""
        return self.spread(self.by_month(daily), length)

    def patch(self, existing: DataFrame, daily: DataFrame, length: Column) -> DataFrame:
        """Upsert ``daily`` values into the ``existing`` rows, padding the arrays to at least ``length`` entries."""
        joined = existing.join(self.by_month(daily), ["month", *self.key], "full")
        return self.spread(
            joined, greatest(length, *(array_size(array) for array in self.arrays))
        )

    def spread(self, monthly: DataFrame, length: Column) -> DataFrame:
        """Convert the ``days`` maps to arrays. Days missing from a map keep their existing array value, if any."""

        def to_array(array: str, measure: str) -> Column:
            def get_day_value(day: Column) -> Column:
                existing = (
                    [try_element_at(array, day)] if array in monthly.columns else []
                )
                return coalesce(
                    try_element_at("days", day)[measure], *existing, lit(0)
                ).cast(self.element_type)

            return transform(sequence(lit(1), length), get_day_value)

        return monthly.withColumns(
            {array: to_array(array, name) for array, name in self.arrays.items()}
        ).drop("days")

    def to_daily(self, monthly: DataFrame) -> DataFrame:
        """Explode the monthly arrays into one row per entity and day, including days with no activity."""
        exploded = monthly.select(
            "month",
            *self.key,
            posexplode(arrays_zip(*self.arrays)).alias("_index", "_day")
        )
        measures = [
            col("_day")[array].alias(measure) for array, measure in self.arrays.items()
        ]
        return exploded.select(
            date_add("month", "_index").alias("date"), *self.key, *measures
        )
