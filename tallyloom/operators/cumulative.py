"""Cumulative tables: one snapshot per entity and period, each containing the entity's full history."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

Period = int | date

# Number of consecutive snapshots of an entity that one task expands.
PERIODS_PER_BAND = 6


@dataclass(frozen=True)
class CumulativeSpec:
    """Defines how an entity's state accumulates over integer or daily periods.

    All methods take ``activity``: one row per entity and active period. The ``appended`` arrays are concatenated in
    period order, and the ``carried`` columns are forward-filled with their latest non-null value. In the output,
    ``is_active`` indicates whether the entity was active in that period, and the optional ``recency`` column holds
    the number of integer periods since it was last active.

    An entity has at most one row per period, so every window and group is bounded by the number of periods,
    regardless of how many source rows the entity has.
    """

    key: tuple[str, ...]
    period: str
    appended: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()
    recency: str | None = None

    def snapshots(self, activity: DataFrame, end_period: int) -> DataFrame:
        """Backfill every snapshot from each entity's first period through ``end_period``, without looping.

        Each snapshot repeats the history, so the output is many times the size of the activity. An entity is therefore
        shuffled as one compact row per band of periods, trimmed to what that band needs, and exploded only afterwards.
        This also spreads a large entity over several tasks, and lets each task write to only a few periods.
        """
        period = col(self.period)
        first_period = col("_states")[0]["_since"]
        band_ends = sequence(lit(end_period), first_period, lit(-PERIODS_PER_BAND))
        band_start = col("_band") - PERIODS_PER_BAND + 1
        band_end = col("_band")
        in_band = F.filter(
            "_states",
            lambda state: (state["_since"] <= band_end)
            & (state["_until"] >= band_start),
        )
        banded = (
            self._careers(activity, end_period)
            .withColumn("_band", explode(band_ends))
            .withColumn("_states", in_band)
            .withColumns(
                {
                    c: F.slice(c, 1, array_max(col("_states")[f"_{c}_size"]))
                    for c in self.appended
                }
            )
            .hint("rebalance", "_band")
        )
        start = greatest("_since", band_start)
        end = least("_until", band_end)
        states = banded.select(
            *self.key, *self.appended, "_band", inline("_states")
        ).filter(start <= end)
        return (
            states.withColumns(
                {c: F.slice(c, 1, col(f"_{c}_size")) for c in self.appended}
            )
            .withColumn(self.period, explode(sequence(start, end)))
            .withColumn("is_active", period == col("_since"))
            .transform(self._with_recency, period - col("_since"))
            .drop("_band", "_since", "_until", *(f"_{c}_size" for c in self.appended))
        )

    def spans(
        self, activity: DataFrame, end_period: Period, start: str, end: str
    ) -> DataFrame:
        """Return snapshots without arrays, collapsing each inactive interval to one row from ``start`` to ``end``."""
        period = col(self.period)
        active = struct(
            period.alias(start), period.alias(end), lit(True).alias("is_active")
        )
        inactive = struct(
            (period + 1).alias(start),
            col("_until").alias(end),
            lit(False).alias("is_active"),
        )
        states = replace(self, appended=())._running_states(activity, end_period)
        return states.select(
            *self.key, *self.carried, inline(array(active, inactive))
        ).filter(f"{start} <= {end}")

    def snapshot(self, activity: DataFrame, as_of: Period) -> DataFrame:
        """Compute the snapshot for ``as_of`` directly from all activity through that period."""
        period = col(self.period)
        latest_values = [
            max_by(c, when(isnotnull(c), period)).alias(c) for c in self.carried
        ]
        return (
            activity.filter(period <= as_of)
            .groupBy(*self.key)
            .agg(*self._joined_arrays(), *latest_values, F.max(period).alias("_since"))
            .withColumns({self.period: lit(as_of), "is_active": col("_since") == as_of})
            .transform(self._with_recency, period - col("_since"))
            .drop("_since")
        )

    def advance(
        self, previous: DataFrame, activity: DataFrame, as_of: Period
    ) -> DataFrame:
        """Compute the snapshot for ``as_of`` incrementally from the ``previous`` one and that period's activity."""
        current = activity.filter(col(self.period) == as_of)
        joined = previous.alias("old").join(
            current.alias("new"), list(self.key), "full"
        )
        is_active = isnotnull(f"new.{self.period}")
        recency_cols = [self.recency] if self.recency else []
        return joined.select(
            *self.key,
            *(
                coalesce(concat(f"old.{c}", f"new.{c}"), f"old.{c}", f"new.{c}").alias(
                    c
                )
                for c in self.appended
            ),
            *(coalesce(f"new.{c}", f"old.{c}").alias(c) for c in self.carried),
            *(
                when(is_active, 0).otherwise(col(f"old.{c}") + 1).alias(c)
                for c in recency_cols
            ),
            is_active.alias("is_active"),
            lit(as_of).alias(self.period),
        )

    def _with_recency(self, df: DataFrame, periods_since_active: Column) -> DataFrame:
        return df.withColumn(self.recency, periods_since_active) if self.recency else df

    def _careers(self, activity: DataFrame, end_period: int) -> DataFrame:
        """Aggregate each entity's history into one row with its full arrays and its ``_states`` in period order."""
        since = col(self.period).alias("_since")
        sizes = (f"_{c}_size" for c in self.appended)
        states = sort_array(
            collect_list(struct(since, "_until", *sizes, *self.carried))
        ).alias("_states")
        return (
            self._running_states(activity, end_period)
            .groupBy(*self.key)
            .agg(*self._joined_arrays(), states)
        )

    def _joined_arrays(self) -> list[Column]:
        return [
            flatten(sort_array(collect_list(struct(self.period, c)))[c]).alias(c)
            for c in self.appended
        ]

    def _running_states(self, activity: DataFrame, end_period: Period) -> DataFrame:
        """Return each active period's forward-filled values and cumulative array sizes, valid through ``_until``."""
        entity_window = Window.partitionBy(*self.key).orderBy(self.period)
        running_window = entity_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return activity.filter(col(self.period) <= end_period).select(
            *self.key,
            self.period,
            *self.appended,
            *(
                F.sum(size(c)).over(running_window).cast("int").alias(f"_{c}_size")
                for c in self.appended
            ),
            *(
                last(c, ignorenulls=True).over(running_window).alias(c)
                for c in self.carried
            ),
            coalesce(lead(self.period).over(entity_window) - 1, lit(end_period)).alias(
                "_until"
            ),
        )
