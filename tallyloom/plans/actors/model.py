"""Actor table definitions and the yearly aggregation of film credits."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from tallyloom.functions.bands import QUALITY_CLASSES, classify_by_threshold
from tallyloom.operators.cumulative import CumulativeSpec
from tallyloom.operators.scd import Scd2Spec
from tallyloom.plans.periods import FIRST_YEAR
from tallyloom.sources.warehouse import Table

# Exclusive lower bound on the yearly mean rating for each quality class.
RATING_THRESHOLDS = {"star": 8, "good": 7, "average": 6}

ACTORS = Table(
    "actors",
    """actor STRING, actorid STRING, films ARRAY<STRUCT<film: STRING, votes: FLOAT, rating: FLOAT, filmid: STRING>>,
    current_year INT, is_active BOOLEAN, quality_class STRING""",
    key=("actorid", "current_year"),
    domains={"quality_class": QUALITY_CLASSES},
    partition="current_year",
    gather=True,
)
ACTOR_HISTORY = Table(
    "actors_history_scd",
    """actor STRING, actorid STRING, quality_class STRING, is_active BOOLEAN, start_date INT, end_date INT,
    current_year INT""",
    key=("actorid", "start_date"),
    domains={"quality_class": QUALITY_CLASSES},
)
COLLAPSED_HISTORY = replace(ACTOR_HISTORY, name="actors_history_collapsed")

CAREER_SPEC = CumulativeSpec(
    ("actorid",),
    "current_year",
    appended=("films",),
    carried=("actor", "quality_class"),
)
HISTORY_SPEC = Scd2Spec(
    ("actorid",), tracked=("quality_class", "is_active"), labels=("actor",)
)
UNLABELLED_HISTORY_SPEC = replace(HISTORY_SPEC, labels=())


def quality_class(rating: Column) -> Column:
    """Map a mean rating to its quality class. Exactly 8, 7 or 6 falls in the lower class, and null maps to 'bad'."""
    return classify_by_threshold(rating, RATING_THRESHOLDS)


def aggregate_yearly_credits(films: DataFrame) -> DataFrame:
    """Return one row per actor and film year, with name, film count, mean rating, quality class and ``films`` array.

    Credits are not deduplicated. If a name has several spellings, the lexicographic maximum is used. The array is only
    collected by query plans that select it; all others shuffle one small row per actor, year and map task.
    """
    ordered = col("_ordered")
    return (
        films.dropna(subset="film_year")
        .groupBy("actorid", "film_year")
        .agg(
            F.max("actor").alias("actor"),
            count("*").alias("film_count"),
            avg("rating").alias("avg_rating"),
            sort_array(collect_list(struct("filmid", "film", "votes", "rating"))).alias(
                "_ordered"
            ),
        )
        .withColumn("quality_class", quality_class(col("avg_rating")))
        .withColumn(
            "films",
            arrays_zip(ordered.film, ordered.votes, ordered.rating, ordered.filmid),
        )
        .drop("_ordered")
    )


def active_years(films: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return the yearly activity that feeds the actor tables, excluding credits before ``first_year``."""
    return aggregate_yearly_credits(
        films.filter(col("film_year") >= first_year)
    ).withColumnRenamed("film_year", "current_year")


def career_spans(
    films: DataFrame, through: int, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return each actor's name, quality class and activity flag, with one row per active year or inactive period."""
    return CAREER_SPEC.spans(
        active_years(films, first_year), through, HISTORY_SPEC.start, HISTORY_SPEC.end
    )


def collapse_history(spans: DataFrame, through: int) -> DataFrame:
    """Return each actor's first and last year for every combination of name, quality class and activity flag."""
    return HISTORY_SPEC.collapse(spans).withColumn("current_year", lit(through))
