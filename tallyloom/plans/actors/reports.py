"""Reports on actor careers and their SCD2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    least,
    sequence,
    when,
)

from tallyloom.functions.bands import QUALITY_CLASSES
from tallyloom.plans.actors.model import (
    UNLABELLED_HISTORY_SPEC,
    career_spans,
    collapse_history,
)
from tallyloom.sources.scratch import materialize


def roster(actors: DataFrame) -> DataFrame:
    """Return the activity flag for each actor and year in the cumulative table, sorted by name with nulls last."""
    return actors.select("actor", "actorid", "current_year", "is_active").orderBy(
        asc_nulls_last("actor")
    )


def most_credited_name(films: DataFrame) -> str | None:
    """Return the actor name with the most credits, breaking ties by ascending name."""
    top_row = (
        films.dropna(subset="actor")
        .groupBy("actor")
        .count()
        .orderBy(desc("count"), "actor")
        .first()
    )
    return top_row.actor if top_row else None


def get_history_by_name(films: DataFrame, name: str | None, through: int) -> DataFrame:
    """Return the collapsed history for the years credited to ``name``. Actors who share a name are kept separate.

    The matching IDs are materialized first, so Spark knows the set is small and filters the credits without a shuffle.
    """
    actor_ids = materialize(
        films.filter(col("actor") == name).select("actorid").distinct()
    )
    spans = career_spans(films.join(actor_ids, "actorid", "left_semi"), through)
    return collapse_history(spans.filter(col("actor") == name), through).orderBy(
        "start_date", "actorid"
    )


def class_transitions(spans: DataFrame) -> DataFrame:
    """Count actors per year and state transition, with their share of all actors in the source state.

    A span counts as a transition in its first year and as a self-transition afterwards. Identical spans are aggregated
    before being exploded into years, so downstream row counts are bounded by the number of years and classes.
    """
    actor_window = Window.partitionBy("actorid").orderBy("start_date")
    span_counts = (
        spans.select(
            lag("quality_class", default="none").over(actor_window).alias("from_class"),
            lag("is_active", default=False).over(actor_window).alias("from_active"),
            col("quality_class").alias("to_class"),
            col("is_active").alias("to_active"),
            "start_date",
            "end_date",
        )
        .groupBy(
            "from_class",
            "from_active",
            "to_class",
            "to_active",
            "start_date",
            "end_date",
        )
        .count()
    )
    is_continuation = col("current_year") > col("start_date")
    from_state_cols = ["current_year", "from_class", "from_active"]
    return (
        span_counts.withColumn(
            "current_year", explode(sequence("start_date", "end_date"))
        )
        .withColumn(
            "from_class",
            when(is_continuation, col("to_class")).otherwise(col("from_class")),
        )
        .withColumn(
            "from_active",
            when(is_continuation, col("to_active")).otherwise(col("from_active")),
        )
        .groupBy(*from_state_cols, "to_class", "to_active")
        .agg(F.sum("count").alias("actors"))
        .withColumn(
            "share",
            col("actors") / F.sum("actors").over(Window.partitionBy(*from_state_cols)),
        )
    )


def cast_quality_breakdown(films: DataFrame, history: DataFrame) -> DataFrame:
    """Count each film's cast members by their quality class and activity flag in the year before release."""
    cast_members = films.select("filmid", "film_year", "actorid").distinct()
    return (
        UNLABELLED_HISTORY_SPEC.as_of(cast_members, history, col("film_year") - 1)
        .groupBy("filmid", "film_year")
        .agg(
            count("*").alias("cast_size"),
            *(
                count_if(col("quality_class") == name).alias(name)
                for name in QUALITY_CLASSES
            ),
            count_if(isnull("quality_class")).alias("newcomers"),
            count_if(~col("is_active")).alias("comebacks"),
        )
    )


def find_overlapping_ranges(history: DataFrame) -> DataFrame:
    """Find pairs of an actor's ranges that would both match a point-in-time join, with their overlap in years."""
    overlap_years = least("first_end", "second_end") - col("second_start") + 1
    return UNLABELLED_HISTORY_SPEC.overlaps(history).withColumn(
        "overlap_years", overlap_years
    )
