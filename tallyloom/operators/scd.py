"""Type 2 slowly changing dimensions (SCD2): one row per entity and range of periods with the same tracked values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

LOOKUP_BIN_PERIODS = 8


@dataclass(frozen=True)
class Scd2Spec:
    """Defines an SCD2 table over integer periods. Both ``start`` and ``end`` are inclusive.

    A change in a ``tracked`` column, compared null-safely, creates a new version. ``labels`` are descriptive
    attributes that can change without creating one.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    labels: tuple[str, ...] = ()
    start: str = "start_date"
    end: str = "end_date"

    @property
    def columns(self) -> list[str]:
        return [*self.labels, *self.key, *self.tracked, self.start, self.end]

    def backfill(self, intervals: DataFrame) -> DataFrame:
        """Merge each entity's adjacent ``intervals`` with equal tracked values into one version with the latest labels.

        Intervals must not overlap. All windows share a single sort, and the last interval of each version becomes its
        output row, so no aggregation is needed.
        """
        window = Window.partitionBy(*self.key).orderBy(self.start)
        state = struct(*self.tracked)
        same_version = (lag(state).over(window) == state) & (
            lag(self.end).over(window) + 1 == col(self.start)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            intervals.withColumn(
                "_opens", when(same_version, None).otherwise(col(self.start))
            )
            .withColumns(
                {
                    "_closes": lead("_opens", default=0).over(window).isNotNull(),
                    self.start: F.max("_opens").over(running_window),
                }
            )
            .filter("_closes")
            .select(self.columns)
        )

    def collapse(self, intervals: DataFrame) -> DataFrame:
        """Return one row per combination of key, labels and tracked values, spanning its first to last period.

        A combination that recurs after a gap still produces a single row, so an entity's ranges may overlap.
        """
        grouped = intervals.groupBy(*self.labels, *self.key, *self.tracked)
        return grouped.agg(
            F.min(self.start).alias(self.start), F.max(self.end).alias(self.end)
        )

    def advance(
        self, history: DataFrame, snapshot: DataFrame, period: int
    ) -> DataFrame:
        """Incrementally merge the ``snapshot`` for ``period`` into the history of earlier periods.

        Closed versions pass through without a shuffle. A current version is extended if its tracked values are
        unchanged, and is otherwise followed by a new version; either way it takes the snapshot's labels. Existing
        history for ``period`` is discarded first, which makes the merge idempotent.
        """
        start, end = col(self.start), col(self.end)
        closed = history.filter(end < period - 1).select(self.columns)
        current = history.filter((start < period) & (end >= period - 1))
        joined = current.select(
            *self.key, struct(*self.labels, *self.tracked, start).alias("old")
        ).join(
            snapshot.select(
                *self.key, struct(*self.labels, *self.tracked).alias("new")
            ),
            list(self.key),
            "full",
        )

        def get_tracked_cols(side: str) -> list[Column]:
            return [col(side)[column].alias(column) for column in self.tracked]

        def build_version(side: str, valid_from: Column, valid_to: Column) -> Column:
            return struct(
                *get_tracked_cols(side),
                valid_from.alias(self.start),
                valid_to.alias(self.end),
            )

        has_old = isnotnull("old")
        has_new = isnotnull("new")
        is_unchanged = (
            has_old
            & has_new
            & (struct(*get_tracked_cols("old")) == struct(*get_tracked_cols("new")))
        )
        old_version = build_version(
            "old",
            col("old")[self.start],
            when(is_unchanged, period).otherwise(period - 1),
        )
        new_version = build_version("new", lit(period), lit(period))
        merged = joined.select(
            *(
                when(has_new, col("new")[c]).otherwise(col("old")[c]).alias(c)
                for c in self.labels
            ),
            *self.key,
            inline(
                array(
                    when(has_old, old_version),
                    when(has_new & ~is_unchanged, new_version),
                )
            ),
        )
        return closed.unionByName(merged.filter(start.isNotNull()))

    def changes(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Diff two histories and return the changed rows with an ``action`` of ``insert``, ``update`` or ``delete``."""
        row_key = [*self.key, self.start]
        content = struct(*self.tracked, self.end)
        old = before.select(*row_key, content.alias("old"))
        new = after.select(*row_key, content.alias("new"))
        action = (
            when(isnull("old"), "insert")
            .when(isnull("new"), "delete")
            .otherwise("update")
        )
        return (
            old.join(new, row_key, "full")
            .filter("NOT old <=> new")
            .select(
                *row_key,
                action.alias("action"),
                coalesce("new", "old").alias("content"),
            )
            .select(*row_key, "action", "content.*")
        )

    def as_of(self, facts: DataFrame, history: DataFrame, period: Column) -> DataFrame:
        """Point-in-time join: add the tracked columns valid in ``period`` to each fact, or null if no version matches.

        Each version is exploded into the period bins it overlaps. Joining on entity and bin limits the versions
        compared with each fact and distributes a hot key across its bins.
        """

        def to_bin(value: Column) -> Column:
            return floor(value / LOOKUP_BIN_PERIODS)

        start, end = col(self.start), col(self.end)
        binned_history = history.select(
            *(col(column).alias(f"_{column}") for column in self.key),
            *self.tracked,
            start.alias("_from"),
            end.alias("_to"),
            explode(sequence(to_bin(start), to_bin(end))).alias("_bin"),
        )
        join_conditions = [col(column) == col(f"_{column}") for column in self.key]
        join_conditions += [
            to_bin(period) == col("_bin"),
            period.between(col("_from"), col("_to")),
        ]
        return facts.join(binned_history, join_conditions, "left").select(
            *facts.columns, *self.tracked
        )

    def overlaps(self, history: DataFrame) -> DataFrame:
        """Return each pair of overlapping versions of an entity. Assumes start periods are unique per entity."""
        prior_window = (
            Window.partitionBy(*self.key)
            .orderBy(self.start)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        first_range = struct(
            col(self.start).alias("first_start"), col(self.end).alias("first_end")
        )
        overlaps = F.filter(
            "_earlier", lambda earlier: earlier.first_end >= col(self.start)
        )
        return history.withColumn(
            "_earlier", collect_list(first_range).over(prior_window)
        ).select(
            *self.key,
            inline(overlaps),
            col(self.start).alias("second_start"),
            col(self.end).alias("second_end"),
        )
