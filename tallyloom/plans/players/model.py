"""Player table definitions and per-season transformations. Players are keyed by name, exactly as stored."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, struct

from tallyloom.functions.bands import QUALITY_CLASSES, classify_by_threshold
from tallyloom.operators.cumulative import CumulativeSpec
from tallyloom.operators.dedupe import deduplicate_by_key
from tallyloom.operators.scd import Scd2Spec
from tallyloom.plans.periods import FIRST_SEASON
from tallyloom.sources.warehouse import Table

# Exclusive lower bound on points per game for each scoring class. By default no season is classified as 'average'.
POINTS_THRESHOLDS = {"star": 20, "good": 15}

ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_number")

PLAYERS = Table(
    "players",
    """player_name STRING, height STRING, college STRING, country STRING, draft_year STRING, draft_number STRING,
    season_stats ARRAY<STRUCT<season: INT, gp: INT, pts: FLOAT, reb: FLOAT, ast: FLOAT>>, scoring_class STRING,
    year_since_last_season INT, current_season INT, is_active BOOLEAN""",
    key=("player_name", "current_season"),
    domains={"scoring_class": QUALITY_CLASSES},
    partition="current_season",
    gather=True,
)
PLAYER_HISTORY = Table(
    "players_scd",
    "player_name STRING, scoring_class STRING, is_active BOOLEAN, start_season INT, end_season INT, current_season INT",
    key=("player_name", "start_season"),
    domains={"scoring_class": QUALITY_CLASSES},
)

CAREER = CumulativeSpec(
    ("player_name",),
    "current_season",
    appended=("season_stats",),
    carried=(*ATTRIBUTES, "scoring_class"),
    recency="year_since_last_season",
)
SCD_SPEC = Scd2Spec(
    ("player_name",),
    tracked=("scoring_class", "is_active"),
    start="start_season",
    end="end_season",
)


def build_season_activity(
    seasons: DataFrame,
    first_season: int = FIRST_SEASON,
    thresholds: Mapping[str, float] = POINTS_THRESHOLDS,
) -> DataFrame:
    """Build the input for the player tables, keeping the highest-scoring row per player and season."""
    deduplicated = deduplicate_by_key(
        seasons.filter(col("season") >= first_season),
        ["player_name", "season"],
        [desc("pts")],
    )
    return deduplicated.select(
        "player_name",
        col("season").alias("current_season"),
        *ATTRIBUTES,
        array(struct("season", "gp", "pts", "reb", "ast")).alias("season_stats"),
        classify_by_threshold(col("pts"), thresholds).alias("scoring_class"),
    )


def get_max_season_points(seasons: DataFrame) -> DataFrame:
    """Return the maximum ``pts`` per player and season. Cheaper than deduplicating when only points are needed."""
    return seasons.groupBy("player_name", "season").agg(F.max("pts").alias("pts"))
