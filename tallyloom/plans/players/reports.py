"""Reports built from player seasons and cumulative snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    try_element_at,
    when,
)

from tallyloom.functions.bands import classify_by_threshold
from tallyloom.operators.cumulative import CumulativeSpec
from tallyloom.operators.scd import Scd2Spec
from tallyloom.plans.players.model import POINTS_THRESHOLDS, get_max_season_points

SCORING = CumulativeSpec(("player_name",), "season", carried=("scoring_class",))
STREAKS = Scd2Spec(("player_name",), tracked=("scoring_class",))


def compute_scoring_streaks(seasons: DataFrame, through: int) -> DataFrame:
    """Group consecutive seasons in the same scoring class into streaks. A missed season doesn't end a streak."""
    classified = get_max_season_points(seasons).withColumn(
        "scoring_class", classify_by_threshold(col("pts"), POINTS_THRESHOLDS)
    )
    return STREAKS.backfill(
        SCORING.spans(classified, through, STREAKS.start, STREAKS.end)
    )


def compute_career_growth(snapshots: DataFrame) -> DataFrame:
    """Divide latest season points by first season points (or by 1 if those are 0), sorted descending per snapshot."""
    first_points, latest_points = (
        try_element_at("season_stats", lit(position)).pts for position in (1, -1)
    )
    growth = latest_points / when(first_points == 0, 1).otherwise(first_points)
    report = snapshots.select("current_season", "player_name", growth.alias("growth"))
    return report.orderBy("current_season", desc_nulls_first("growth"))


def unnest_seasons(snapshots: DataFrame) -> DataFrame:
    """Explode ``season_stats`` into one row per player snapshot and season played."""
    return snapshots.select("current_season", "player_name", inline("season_stats"))


def compute_status_changes(seasons: DataFrame, through: int) -> DataFrame:
    """Return each player's status per season since their debut: new, continued, retired, returned or stayed_retired."""
    career_window = Window.partitionBy("player_name").orderBy("season")
    active_seasons = (
        seasons.filter(col("season") <= through)
        .select("player_name", "season")
        .distinct()
    )
    season_ranges = active_seasons.select(
        "*",
        row_number().over(career_window).alias("seasons_played"),
        (col("season") - lag("season").over(career_window) - 1).alias("missed"),
        (lead("season", default=through + 1).over(career_window) - 1).alias("until"),
    )
    seasons_since_active = col("current_season") - col("season")
    seasons_missed = col("missed")
    status = (
        when(seasons_since_active > 1, "stayed_retired")
        .when(seasons_since_active == 1, "retired")
        .when(seasons_missed > 0, "returned")
        .when(seasons_missed == 0, "continued")
        .otherwise("new")
    )
    return season_ranges.withColumn(
        "current_season", explode(sequence("season", "until"))
    ).select(
        "player_name",
        "current_season",
        status.alias("status"),
        "seasons_played",
        when(status == "returned", seasons_missed).alias("seasons_away"),
    )


def compute_season_coverage(seasons: DataFrame, expected: range) -> DataFrame:
    """Count rows, players and debuts for each ``expected`` or observed season, and add the earliest source season."""
    season = col("season")
    row_counts = seasons.groupBy("player_name", "season").agg(count("*").alias("rows"))
    row_counts = row_counts.withColumn(
        "is_debut", season == F.min(season).over(Window.partitionBy("player_name"))
    )
    season_spine = seasons.sparkSession.range(
        expected.start, expected.stop, numPartitions=1
    )
    return (
        row_counts.unionByName(
            season_spine.select(col("id").cast("int").alias("season")),
            allowMissingColumns=True,
        )
        .groupBy("season")
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("source_rows"),
            count("player_name").alias("players"),
            count_if("is_debut").alias("debuts"),
        )
        .withColumn("first_season", seasons.agg(F.min("season")).scalar())
    )
