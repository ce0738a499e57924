"""Game fact model: deduplication rules for game details and headers, and the transform to fact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, inline, lit, struct

from tallyloom.functions.box_score import ABSENCE_CODES, clock_minutes, has_absence_code
from tallyloom.operators.dedupe import deduplicate_by_key
from tallyloom.operators.partitioning import prepare_for_skew_join
from tallyloom.sources.warehouse import Table

LINE_KEY = ("game_id", "team_id", "player_id")

# Box-score statistics stored as measures in the fact table.
STAT_COLUMNS = (
    *("fgm", "fga", "fg3m", "fg3a", "ftm", "fta"),
    *(
        "oreb",
        "dreb",
        "reb",
        "ast",
        "stl",
        "blk",
        "turnovers",
        "pf",
        "pts",
        "plus_minus",
    ),
)

# The declared grain is one row per date, team and player, but a player can have two games on the same date.
# The table key therefore uses the game instead of the date, and duplicates on the declared key are reported.
DECLARED_KEY = ("dim_game_date", "dim_team_id", "dim_player_id")

GAME_FACT = Table(
    "fact_game_details",
    f"""game_id BIGINT, dim_game_date DATE, dim_season INT, dim_team_id BIGINT, dim_player_id BIGINT,
    dim_player_name STRING, dim_start_position STRING, dim_is_playing_at_home BOOLEAN, dim_did_not_play BOOLEAN,
    dim_did_not_dress BOOLEAN, dim_not_with_team BOOLEAN, m_minutes FLOAT,
    {", ".join(f"m_{stat} INT" for stat in STAT_COLUMNS)}""",
    key=("game_id", "dim_team_id", "dim_player_id"),
    partition="dim_season",
)
FACT_FINDINGS = Table(
    "fact_game_details_findings",
    "finding STRING, value STRING, row_count BIGINT",
    key=("finding", "value"),
    domains={"finding": ("shared_declared_key", "unreadable_minutes")},
)


def deduplicate_headers(games: DataFrame) -> DataFrame:
    """Keep the earliest header per game, breaking ties by the remaining columns in descending order."""
    return deduplicate_by_key(games, ["game_id"], [asc("game_date_est")])


def deduplicate_lines(
    details: DataFrame,
    key: Sequence[str] = LINE_KEY,
    through: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Keep the highest-scoring row per ``key``, breaking ties by the remaining columns in descending order.

    Ties are broken left to right, so later columns never affect the values kept for earlier ones. Pass ``through``
    to select only ``pts`` and the columns up to and including that one, so the rest are neither read nor shuffled.
    With ``in_place``, rows whose key is already unique are not shuffled.
    """
    if through:
        leading_columns = details.columns[: details.columns.index(through) + 1]
        details = details.select(*dict.fromkeys([*leading_columns, "pts"]))
    return deduplicate_by_key(details, key, [desc("pts")], in_place)


def line_points(details: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return the maximum ``pts`` per ``key``, which is the value that full deduplication would keep."""
    return details.groupBy(*key).agg(F.max("pts").alias("pts"))


def join_headers(details: DataFrame, games: DataFrame) -> DataFrame:
    """Inner join detail rows to deduplicated game headers, splitting skewed games across tasks."""
    return details.join(prepare_for_skew_join(deduplicate_headers(games)), "game_id")


def game_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build the fact table from the raw tables, deduplicating both first to prevent join fan-out."""
    return join_headers(deduplicate_lines(details, in_place=True), games).select(
        "game_id",
        col("game_date_est").alias("dim_game_date"),
        *(
            col(c).alias(f"dim_{c}")
            for c in ("season", "team_id", "player_id", "player_name", "start_position")
        ),
        (col("team_id") == col("home_team_id")).alias("dim_is_playing_at_home"),
        *(
            has_absence_code(col("comment_text"), code).alias(f"dim_{reason}")
            for reason, code in ABSENCE_CODES.items()
        ),
        clock_minutes(col("min_text")).cast("float").alias("m_minutes"),
        *(col(stat).alias(f"m_{stat}") for stat in STAT_COLUMNS),
    )


def unpivot_sides(headers: DataFrame) -> DataFrame:
    """Unpivot each header into home and away rows, adding ``side``, ``team_id``, ``points`` and ``conceded``."""

    def build_side_struct(
        side: str, team_col: str, points_col: str, conceded_col: str
    ) -> Column:
        columns = {
            "side": lit(side),
            "team_id": col(team_col),
            "points": col(points_col),
            "conceded": col(conceded_col),
        }
        return struct(*(column.alias(alias) for alias, column in columns.items()))

    home = build_side_struct("home", "home_team_id", "pts_home", "pts_away")
    away = build_side_struct("away", "visitor_team_id", "pts_away", "pts_home")
    return headers.select("*", inline(array(home, away)))
