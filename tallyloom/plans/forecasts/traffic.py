"""Next-week forecasts from web events: user retention and hits per host."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    lit,
    log1p,
    map_from_entries,
    median,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyloom.functions.bits import BITMASK_DAYS, active_days, day_bit
from tallyloom.operators.learning import fit_logistic
from tallyloom.plans.hosts.model import get_host_events
from tallyloom.plans.users.model import get_user_events
from tallyloom.sources.scratch import checkpoint

DAYS_PER_WEEK = 7

# Candidate lookback windows, in days, for estimating a host's traffic level.
LEVEL_SPANS = (7, 11, 15, 21)


def forecast_user_returns(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the probability that each user seen by ``cutoff`` is active the next week, with the actual outcome.

    Training features are computed as of one week earlier, so the labels are known by the cutoff. All features derive
    from an activity bitmask, so rows with the same bitmask and label are aggregated into one weighted example.
    """
    day = col("date")
    train_cutoff = cutoff - timedelta(DAYS_PER_WEEK)
    users = checkpoint(
        get_user_events(events)
        .filter(day <= cutoff + timedelta(DAYS_PER_WEEK))
        .groupBy("user_id")
        .agg(
            F.min(day).alias("first_day"),
            bit_or(day_bit(day, lit(cutoff))).alias("word"),
            bit_or(day_bit(day, lit(train_cutoff))).alias("earlier_word"),
            bool_or(day > cutoff).alias("returned"),
        )
        .filter(col("first_day") <= cutoff)
    )
    bitmask = col("word")
    recent_days = active_days(bitmask, range(DAYS_PER_WEEK))
    prior_days = active_days(bitmask, range(DAYS_PER_WEEK, 2 * DAYS_PER_WEEK))
    features = [
        recent_days,
        log1p(recent_days),
        log1p(prior_days),
        log1p(active_days(bitmask, range(2 * DAYS_PER_WEEK, 3 * DAYS_PER_WEEK))),
        active_days(bitmask, range(3)),
        active_days(bitmask, range(DAYS_PER_WEEK, BITMASK_DAYS)) == 0,
    ]
    train_users = users.filter(col("first_day") <= train_cutoff)
    train_df = train_users.select(
        col("earlier_word").alias("word"), (recent_days > 0).alias("came_back")
    )
    prediction = fit_logistic(
        train_df.groupBy("word", "came_back").count(),
        features,
        col("came_back"),
        col("count"),
    )
    probability = coalesce(prediction, (recent_days + 1) / (DAYS_PER_WEEK + 2)).alias(
        "return_probability"
    )
    return users.select(
        "user_id", recent_days.alias("recent_days"), "returned", probability
    )


def forecast_host_hits(
    events: DataFrame, cutoff: date, level_spans: Sequence[int] = LEVEL_SPANS
) -> DataFrame:
    """Forecast each existing host's daily hits for the week after ``cutoff``, alongside actual and prior-week hits.

    A forecast is the host's level times a day-of-week factor estimated across all hosts. The level is a median of
    recent days, so it is robust to one-day spikes. The lookback window is chosen by backtesting each of ``level_spans``
    on the week before the cutoff, so the model uses one more week of history than the longest span.
    """
    day = col("date")
    backtest_cutoff = cutoff - timedelta(DAYS_PER_WEEK)
    in_lookback = day > backtest_cutoff - timedelta(max(level_spans))
    hosts = checkpoint(
        get_host_events(events)
        .filter(day <= cutoff + timedelta(DAYS_PER_WEEK))
        .groupBy("host", "date")
        .count()
        .groupBy("host")
        .agg(
            F.min(day).alias("first_day"),
            map_from_entries(
                collect_list(when(in_lookback, struct("date", "count")))
            ).alias("hits"),
        )
    )
    factors = _weekday_factors(hosts, cutoff)
    error_exprs = (
        F.sum(F.abs(col(f"by_{span}") - col("actual_hits"))) for span in level_spans
    )
    backtest_errors = (
        _forecast_next_week(hosts, backtest_cutoff, factors, level_spans)
        .agg(*error_exprs)
        .first()
    )
    _, best_span = min(
        (error or 0, span) for error, span in zip(backtest_errors, level_spans)
    )
    return _forecast_next_week(hosts, cutoff, factors, [best_span]).withColumnRenamed(
        f"by_{best_span}", "predicted_hits"
    )


def _weekday_factors(hosts: DataFrame, cutoff: date) -> list[float]:
    """Return each weekday's median total hits up to ``cutoff``, divided by the mean of those medians, Monday first."""
    daily_hits = hosts.select(explode("hits").alias("date", "hits")).filter(
        col("date") <= cutoff
    )
    daily_totals = daily_hits.groupBy("date").agg(F.sum("hits").alias("hits"))
    medians = dict(
        daily_totals.groupBy(F.weekday("date")).agg(median("hits")).take(DAYS_PER_WEEK)
    )
    mean = sum(medians.values()) / len(medians) if medians else 1
    return [medians.get(weekday, mean) / mean for weekday in range(DAYS_PER_WEEK)]


def _forecast_next_week(
    hosts: DataFrame, cutoff: date, factors: list[float], spans: Sequence[int]
) -> DataFrame:
    """Return one row per host seen by ``cutoff`` and day of the next week, with a ``by_<span>`` forecast per span."""

    def get_hits(day: Column) -> Column:
        return coalesce(try_element_at("hits", day), lit(0))

    def get_weekday_factor(day: Column) -> Column:
        return get(lit(factors), F.weekday(day))

    def estimate_level(span: int) -> Column:
        days = sequence(
            greatest("first_day", lit(cutoff - timedelta(span - 1))), lit(cutoff)
        )
        adjusted_hits = sort_array(
            transform(days, lambda day: get_hits(day) / get_weekday_factor(day))
        )
        return get(adjusted_hits, floor(size(days) / 2).cast("int"))

    day = col("date")
    return (
        hosts.filter(col("first_day") <= cutoff)
        .withColumns({f"by_{span}": estimate_level(span) for span in spans})
        .withColumn(
            "date", explode(sequence(lit(cutoff) + 1, lit(cutoff) + DAYS_PER_WEEK))
        )
        .select(
            "host",
            "date",
            get_hits(day - DAYS_PER_WEEK).alias("last_week_hits"),
            get_hits(day).alias("actual_hits"),
            *(
                (col(f"by_{span}") * get_weekday_factor(day)).alias(f"by_{span}")
                for span in spans
            ),
        )
    )
