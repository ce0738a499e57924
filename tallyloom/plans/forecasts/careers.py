"""Next-period forecasts from career history: an actor's mean rating and a player's points per game."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    when,
)

from tallyloom.operators.learning import fit_linear, is_finite
from tallyloom.plans.actors.model import quality_class
from tallyloom.plans.players.model import get_max_season_points
from tallyloom.sources.scratch import checkpoint

# Smoothing pseudo-count: small-sample means shrink towards a learned prior weighted as this many ratings.
PRIOR_RATINGS = 2


def _fall_back_to_last(prediction: Column, last_value_col: str) -> Column:
    return coalesce(
        prediction, when(is_finite(col(last_value_col)), col(last_value_col)), lit(0.0)
    )


def forecast_actor_ratings(films: DataFrame, year: int) -> DataFrame:
    """Forecast mean rating and quality class in ``year`` for actors rated in both that year and an earlier one.

    The linear model combines smoothed means over the last rated year, the last four and the whole career. A mean
    based on more ratings carries more weight.
    """
    actor_window = Window.partitionBy("actorid").orderBy("film_year")
    lookbacks = {"last": -1, "recent": -4, "career": Window.unboundedPreceding}
    features = {}
    for name, frame_start in lookbacks.items():
        lookback_window = actor_window.rowsBetween(frame_start, -1)
        smoothed_count = F.sum("ratings").over(lookback_window) + PRIOR_RATINGS
        features[f"{name}_level"] = (
            F.sum("total").over(lookback_window) / smoothed_count
        )
        features[f"{name}_prior"] = PRIOR_RATINGS / smoothed_count
    dataset = checkpoint(
        films.filter(isnotnull("rating") & (col("film_year") <= year))
        .groupBy("actorid", "film_year")
        .agg(
            F.sum("rating").alias("total"),
            count("*").alias("ratings"),
            avg("rating").alias("actual_rating"),
        )
        .withColumns(
            {"last_rating": lag("actual_rating").over(actor_window), **features}
        )
        .filter("last_rating IS NOT NULL")
    )
    prediction = fit_linear(
        dataset.filter(col("film_year") < year),
        [*map(col, features)],
        col("actual_rating"),
    )
    return (
        dataset.filter(col("film_year") == year)
        .select(
            "actorid",
            "last_rating",
            "actual_rating",
            _fall_back_to_last(prediction, "last_rating").alias("predicted_rating"),
        )
        .withColumn("predicted_class", quality_class(col("predicted_rating")))
    )


def forecast_player_points(
    seasons: DataFrame, season: int, max_career_age: int = 25
) -> DataFrame:
    """Forecast points per game in ``season`` for players with points recorded in both that season and an earlier one.

    The linear model combines last season's points with recent and career averages, and scales the recent average by
    a career-age curve. Career age is capped at ``max_career_age`` seasons.
    """
    player_window = Window.partitionBy("player_name").orderBy("season")
    base_features = {
        "last_pts": lag("pts").over(player_window),
        "recent_pts": avg("pts").over(player_window.rowsBetween(-3, -1)),
        "career_pts": avg("pts").over(
            player_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "age": least(
            col("season").cast("double") - F.min("season").over(player_window),
            lit(max_career_age),
        ),
    }
    dataset = get_max_season_points(
        seasons.filter(isnotnull("pts") & (col("season") <= season))
    )
    dataset = checkpoint(
        dataset.withColumns(base_features).filter("last_pts IS NOT NULL")
    )
    recent_pts = col("recent_pts")
    age = col("age")
    features = [
        *map(col, base_features),
        recent_pts * age,
        recent_pts * age * age,
        recent_pts / age,
    ]
    prediction = fit_linear(
        dataset.filter(col("season") < season), features, col("pts")
    )
    predicted_pts = greatest(_fall_back_to_last(prediction, "last_pts"), lit(0.0))
    return dataset.filter(col("season") == season).select(
        "player_name",
        "last_pts",
        col("pts").alias("actual_pts"),
        predicted_pts.alias("predicted_pts"),
    )
