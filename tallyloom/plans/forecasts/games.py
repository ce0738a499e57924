"""Box-score models: game outcome prediction and playing style clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tallyloom.operators.learning import assign_clusters, fit_logistic, standardise
from tallyloom.plans.games.model import LINE_KEY, deduplicate_headers, deduplicate_lines
from tallyloom.sources.scratch import checkpoint

STYLE_STATS = ("pts", "reb", "ast", "stl", "blk")

# Smoothing pseudo-count: a player's form shrinks towards 0 as if it included this many all-zero games.
PRIOR_GAMES = 3
MEASURES = ("pts", "plus_minus", "margin")
FORM_COLUMNS = (*MEASURES, "novelty")


def home_wins(
    details: DataFrame, games: DataFrame, season: int, form_days: int = 40
) -> DataFrame:
    """Predict the home win probability for each game in ``season`` with a known result, training on earlier seasons.

    Features are the differences in form between the two rosters. A player's form is their smoothed mean over their
    previous ``form_days`` game days. This avoids leakage: only a game's date, teams and rosters enter its prediction.
    """
    headers = checkpoint(deduplicate_headers(games))
    side = when(col("team_id") == col("home_team_id"), 1).when(
        col("team_id") == col("visitor_team_id"), -1
    )
    player_games = checkpoint(
        details.groupBy(*LINE_KEY)
        .agg(F.max("pts").alias("pts"), F.max("plus_minus").alias("plus_minus"))
        .join(headers, "game_id")
        .select(
            "game_id",
            "player_id",
            "game_date_est",
            side.alias("side"),
            "pts",
            "plus_minus",
            (side * (col("pts_home").cast("bigint") - col("pts_away"))).alias("margin"),
        )
    )
    is_home = col("side") == 1
    is_away = col("side") == -1
    form_diffs = [
        (avg(when(is_home, col(m))) - avg(when(is_away, col(m)))).alias(m)
        for m in FORM_COLUMNS
    ]
    matchups = (
        player_games.drop(*MEASURES)
        .join(
            _compute_player_form(player_games, form_days),
            ["player_id", "game_date_est"],
        )
        .groupBy("game_id")
    )
    dataset = checkpoint(
        headers.filter(col("home_team_wins").isin(0, 1) & (col("season") <= season))
        .select("game_id", "season", (col("home_team_wins") == 1).alias("home_won"))
        .join(matchups.agg(*form_diffs), "game_id", "left")
    )
    features = [coalesce(name, lit(0.0)) for name in FORM_COLUMNS]
    prediction = fit_logistic(
        dataset.filter(col("season") < season), features, col("home_won")
    )
    probability = coalesce(prediction, lit(0.5)).alias("home_win_probability")
    return dataset.filter(col("season") == season).select(
        "game_id", "home_won", probability
    )


def _compute_player_form(player_games: DataFrame, form_days: int) -> DataFrame:
    """Compute each player's smoothed rolling means before each game day. ``novelty`` is the weight of the prior."""
    window = (
        Window.partitionBy("player_id")
        .orderBy("game_date_est")
        .rowsBetween(-form_days, -1)
    )
    smoothed_count = count("*").over(window) + PRIOR_GAMES
    daily_stats = player_games.groupBy("player_id", "game_date_est").agg(
        *(avg(m).alias(m) for m in MEASURES)
    )
    rolling_means = {
        m: coalesce(F.sum(m).over(window), lit(0)) / smoothed_count for m in MEASURES
    }
    return daily_stats.withColumns(
        {**rolling_means, "novelty": PRIOR_GAMES / smoothed_count}
    )


def cluster_playing_styles(details: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster players on standardised per-game averages, and return each player's averages and ``cluster_id``."""
    complete_lines = deduplicate_lines(
        details, ["game_id", "player_id"], through="blk"
    ).dropna(subset=STYLE_STATS)
    means = [avg(stat).alias(f"avg_{stat}") for stat in STYLE_STATS]
    players = checkpoint(
        complete_lines.groupBy("player_id").agg(count("*").alias("num_games"), *means)
    )
    return assign_clusters(
        players,
        standardise(players, [f"avg_{stat}" for stat in STYLE_STATS]),
        num_clusters,
    )
