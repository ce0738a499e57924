"""Reports built from box scores and game headers.

Each report deduplicates only the detail columns it needs; most need just the maximum points per key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    trunc,
    when,
)

from tallyloom.functions.box_score import (
    ABSENCE_CODES,
    clock_minutes,
    has_any_absence_code,
    has_absence_code,
)
from tallyloom.operators.runs import find_runs
from tallyloom.plans.games.model import (
    deduplicate_headers,
    deduplicate_lines,
    line_points,
    unpivot_sides,
    join_headers,
)

GRAINS = {
    "player_team": ("player_id", "team_id"),
    "player_season": ("player_id", "season"),
    "team": ("team_id",),
    "total": (),
}


def with_teams(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Inner join fact rows to every matching team row, keeping the columns of both."""
    return teams.join(fact, col("team_id") == col("dim_team_id"))


def rollups(details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate fact rows, games and points at all ``GRAINS`` in one pass. Null seasons form their own group."""
    dimensions = ("player_id", "team_id", "season")
    grain = lit(None)
    for name, group_columns in GRAINS.items():
        grouping_mask = int(
            "".join(
                "0" if dimension in group_columns else "1" for dimension in dimensions
            ),
            2,
        )
        grain = when(grouping_id() == grouping_mask, name).otherwise(grain)
    totals = (
        join_headers(line_points(details), games)
        .groupingSets(
            [list(group_columns) for group_columns in GRAINS.values()], *dimensions
        )
        .agg(
            grain.alias("grain"),
            count("*").alias("fact_rows"),
            count_distinct("game_id").alias("num_games"),
            F.sum("pts").alias("points"),
            F.max("pts").alias("best_points"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def availability(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return each player's number of box-score listings, absences by reason, absence rate and minutes played."""
    comment = col("comment_text")
    return (
        join_headers(deduplicate_lines(details, through="min_text"), games)
        .groupBy("player_id")
        .agg(
            count("*").alias("listed"),
            *(
                count_if(has_absence_code(comment, code)).alias(reason)
                for reason, code in ABSENCE_CODES.items()
            ),
            (count_if(has_any_absence_code(comment)) / count("*")).alias(
                "absence_rate"
            ),
            F.sum(clock_minutes(col("min_text"))).alias("minutes"),
        )
    )


def top_scorers(details: DataFrame, games: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` scorers per season; ties share a rank. Each task emits only its local top ranks."""
    scores = line_points(details.filter("pts IS NOT NULL"), ["game_id", "player_id"])
    rank = F.rank().over(Window.partitionBy("season").orderBy(desc("points")))
    return (
        join_headers(scores, games)
        .filter("season IS NOT NULL")
        .groupBy("season", "player_id")
        .agg(F.sum("pts").alias("points"), count("*").alias("num_games"))
        .select("season", "player_id", rank.alias("place"), "points", "num_games")
        .filter(col("place") <= places)
        .withColumn("points_per_game", col("points") / col("num_games"))
    )


def standings(games: DataFrame) -> DataFrame:
    """Compute wins, losses, point margin and longest winning streak per team and season, from valid game results.

    Team cardinality stays low as the data grows, so streaks are computed per day and then merged for parallelism.
    """
    valid_games = deduplicate_headers(games).filter(
        "season IS NOT NULL AND home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)"
    )
    key = ["season", "team_id"]
    is_home = col("side") == "home"
    is_win = col("won")
    results = unpivot_sides(valid_games).withColumn(
        "won", is_home == (col("home_team_wins") == 1)
    )
    measures = {
        "home_wins": (is_win & is_home).cast("int"),
        "margin": coalesce(col("points").cast("bigint") - col("conceded"), lit(0)),
    }
    streaks = find_runs(
        results,
        key,
        ["game_date_est", "game_id"],
        "won",
        col("game_date_est"),
        measures,
    )
    wins = when(is_win, col("length")).otherwise(0)
    return streaks.groupBy(*key).agg(
        F.sum(wins).alias("wins"),
        F.sum(col("length") - wins).alias("losses"),
        *(F.sum(name).alias(name) for name in measures),
        F.max(wins).alias("longest_win_run"),
    )


def team_stints(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of team membership: one row per run of a player's consecutive games with a team."""
    player_games = deduplicate_lines(
        details.select("game_id", "player_id", "team_id", "pts"),
        ["game_id", "player_id"],
    )
    with_dates = join_headers(player_games, games)
    stints = find_runs(
        with_dates,
        ["player_id"],
        ["game_date_est", "game_id"],
        "team_id",
        trunc("game_date_est", "month"),
    )
    return stints.select(
        "player_id",
        col("run").cast("int").alias("stint"),
        "team_id",
        col("first").alias("first_date"),
        col("last").alias("last_date"),
        col("length").alias("num_games"),
        col("is_last").alias("is_current"),
    )


def find_score_mismatches(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return home and away scores that differ from the team's box-score total, or where either value is null."""
    team_totals = (
        line_points(details)
        .groupBy("game_id", "team_id")
        .agg(F.sum("pts").alias("line_points"))
    )
    return (
        unpivot_sides(deduplicate_headers(games))
        .join(team_totals, ["game_id", "team_id"], "left")
        .select(
            "game_id",
            "side",
            "team_id",
            col("points").alias("header_points"),
            "line_points",
        )
        .withColumn("difference", col("header_points") - col("line_points"))
        .filter("difference IS DISTINCT FROM 0")
    )
