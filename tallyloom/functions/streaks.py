"""Activity streaks and gaps in an ascending, non-empty array of distinct dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    date_diff,
    date_sub,
    greatest,
    lit,
    struct,
    when,
)


def streak_summary(days: Column) -> Column:
    """Compute a struct of streak statistics in a single pass over the dates.

    ``current_streak`` is the number of consecutive days ending on ``last_day``. ``longest_streak`` is the length of the
    longest streak, and ``streak_start`` is its first day (the earliest on ties). ``longest_gap`` is the maximum number
    of consecutive inactive days.
    """

    def build_state(
        last_day, current_streak, longest_streak, streak_start, longest_gap
    ) -> Column:
        return struct(
            last_day.alias("last_day"),
            current_streak.alias("current_streak"),
            longest_streak.alias("longest_streak"),
            streak_start.alias("streak_start"),
            longest_gap.alias("longest_gap"),
        )

    def update_state(state: Column, day: Column) -> Column:
        gap = date_diff(day, state.last_day) - 1
        streak = when(gap == 0, state.current_streak + 1).otherwise(1)
        start = when(
            streak > state.longest_streak, date_sub(day, streak - 1)
        ).otherwise(state.streak_start)
        longest = greatest(streak, state.longest_streak)
        return build_state(
            day, streak, longest, start, greatest(gap, state.longest_gap)
        )

    null_date = lit(None).cast("date")
    zero = lit(0)
    return aggregate(
        days, build_state(null_date, zero, zero, null_date, zero), update_state
    )
