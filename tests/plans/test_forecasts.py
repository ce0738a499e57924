"""Test the models for holdout accuracy, data leakage from holdout periods, and valid output on any input."""

from datetime import date, timedelta

import duckdb
import numpy as np
import pytest

from tallyloom.plans.forecasts import queries
from tallyloom.plans.forecasts import sql as forecast_sql
from tallyloom.sources.raw import SCHEMAS
from tallyloom.sources.scratch import checkpoint
from tests.support.compare import assert_matches_sql
from tests.support.sources import write_sources

# Per model: prediction columns, the valid range of the first one, and reference SQL for all other columns.
MODELS = {
    queries.actor_ratings: (
        ["predicted_rating", "predicted_class"],
        (0, 11),
        forecast_sql.ACTOR_RATINGS,
    ),
    queries.player_points: (["predicted_pts"], (0, 100), forecast_sql.PLAYER_POINTS),
    queries.user_returns: (["return_probability"], (0, 1), forecast_sql.USER_RETURNS),
    queries.host_hits: (["predicted_hits"], (0, 1e6), forecast_sql.HOST_HITS),
    queries.home_wins: (["home_win_probability"], (0, 1), forecast_sql.HOME_WINS),
    queries.playing_styles: (["cluster_id"], (0, 3), forecast_sql.PLAYER_AVERAGES),
}

FEWER_LATER_EVENTS = {
    "web_events": "FROM t WHERE event_time < DATE '2023-01-25' OR hour(event_time) < 9"
}

# Per forecast: a change to the holdout data that must not affect its predictions.
FUTURE_PERTURBATIONS = {
    queries.actor_ratings: {
        "actor_films": "SELECT * REPLACE (if(film_year < 2022, rating, rating / 2) AS rating) FROM t"
    },
    queries.player_points: {
        "player_seasons": "SELECT * REPLACE (if(season >= 2023, pts * 2, pts) AS pts) FROM t"
    },
    queries.user_returns: FEWER_LATER_EVENTS,
    queries.host_hits: FEWER_LATER_EVENTS,
}


def create_modified_sources(sources, folder, sql_by_table):
    """Copy the sources, replacing each table in ``sql_by_table`` (aliased as ``t``) with its query's result."""
    for name in SCHEMAS:
        relation = duckdb.read_parquet(f"{sources}/{name}.parquet").query(
            "t", sql_by_table.get(name, "FROM t")
        )
        relation.write_parquet(f"{folder}/{name}.parquet")
    return str(folder)


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def run_kmeans(points, num_clusters, seed):
    centroids = np.random.default_rng(seed).choice(points, num_clusters, replace=False)
    for _ in range(60):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@pytest.mark.parametrize("query", MODELS)
def test_non_prediction_columns_match_sql_and_predictions_are_in_range(
    spark, sources, query
):
    prediction_columns, (lower_bound, upper_bound), sql = MODELS[query]
    result = checkpoint(query(spark, sources))
    assert_matches_sql(result.drop(*prediction_columns), sources, sql)
    assert all(
        lower_bound <= row[prediction_columns[0]] <= upper_bound
        for row in result.collect()
    )


@pytest.mark.parametrize("query", FUTURE_PERTURBATIONS)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_sources, tmp_path, query
):
    prediction_column = MODELS[query][0][0]
    folders = sample_sources, create_modified_sources(
        sample_sources, tmp_path, FUTURE_PERTURBATIONS[query]
    )
    before, after = (sorted(query(spark, folder).collect()) for folder in folders)
    assert [row[:-1] for row in before] != [row[:-1] for row in after]
    assert [row[prediction_column] for row in after] == pytest.approx(
        [row[prediction_column] for row in before]
    )


def test_game_result_does_not_leak_into_its_prediction(spark, sample_sources, tmp_path):
    before = {
        row.game_id: row.home_win_probability
        for row in queries.home_wins(spark, sample_sources).collect()
    }
    game_id = max(before)
    perturbations = {
        "games": f"SELECT * REPLACE (if(game_id = {game_id}, 500, pts_home) AS pts_home) FROM t",
        "game_details": f"""
            SELECT * REPLACE (if(game_id = {game_id}, (player_id % 90)::INT, pts) AS pts,
                              if(game_id = {game_id}, NULL, plus_minus) AS plus_minus) FROM t""",
    }
    after = queries.home_wins(
        spark, create_modified_sources(sample_sources, tmp_path, perturbations)
    ).where(f"game_id = {game_id}")
    assert after.first().home_win_probability == pytest.approx(before[game_id])


def test_non_finite_ratings_produce_finite_forecasts(spark, tmp_path):
    ratings = {f"a{actor}": [actor % 7 + 2, actor % 5 + 3, 6] for actor in range(60)}
    ratings |= {"nan": [5, float("nan"), 6], "infinite": [float("inf"), 7, 6]}
    credits = [
        {"actorid": actor, "filmid": "f", "film_year": year, "rating": rating}
        for actor, values in ratings.items()
        for year, rating in enumerate(values, 2020)
    ]
    result = queries.actor_ratings(
        spark, write_sources(tmp_path, actor_films=credits)
    ).toPandas()
    assert len(result) == len(ratings) and np.isfinite(result.predicted_rating).all()


@pytest.mark.parametrize("training_games", [5, 19, 20])
def test_model_fits_small_training_set_without_overconfidence(
    spark, tmp_path, training_games
):
    games, detail_rows = [], []
    for game in range(training_games + 2):
        home = game % 2
        season = 2021 + (game >= training_games)
        day = date(2022, 1, 1) + timedelta(game)
        teams = {"home_team_id": home, "visitor_team_id": 1 - home}
        games.append(
            {
                "game_id": game,
                "game_date_est": day,
                "season": season,
                "home_team_wins": home,
                **teams,
            }
        )
        detail_rows += [
            {"game_id": game, "team_id": team, "player_id": team, "pts": 10 + 20 * team}
            for team in (0, 1)
        ]
    rows = queries.home_wins(
        spark, write_sources(tmp_path, games=games, game_details=detail_rows)
    ).collect()
    probability_by_outcome = {row.home_won: row.home_win_probability for row in rows}
    assert (
        0.02 < probability_by_outcome[False] < 0.4
        and 0.6 < probability_by_outcome[True] < 0.98
    )


def test_predicted_class_matches_predicted_rating_bucket(spark, sample_sources):
    rows = queries.actor_ratings(spark, sample_sources).collect()
    buckets = [
        ("bad", "average", "good", "star")[
            sum(row.predicted_rating > n for n in (6, 7, 8))
        ]
        for row in rows
    ]
    assert [row.predicted_class for row in rows] == buckets and len(set(buckets)) > 2


def test_few_distinct_feature_vectors_get_one_cluster_each(spark, tmp_path):
    base_row = {"game_id": 1, "team_id": 1, "reb": 1, "ast": 1, "stl": 1, "blk": 1}
    detail_rows = [
        {**base_row, "player_id": player, "pts": points}
        for player, points in enumerate([0] * 40 + [5, 9])
    ]
    result = queries.playing_styles(
        spark, write_sources(tmp_path, game_details=detail_rows)
    ).toPandas()
    assert (
        result.cluster_id.nunique() == 3
        and result.groupby("avg_pts").cluster_id.nunique().max() == 1
    )


def test_rating_forecasts_beat_last_rating_baseline(spark, large_sources):
    result = queries.actor_ratings(spark, large_sources).toPandas()
    forecasts = result.predicted_rating, result.last_rating
    rmse = [
        mean_squared_error(forecast, result.actual_rating) ** 0.5
        for forecast in forecasts
    ]
    assert rmse[0] <= 0.85 * rmse[1]


def test_points_forecasts_beat_last_season_baseline(spark, large_sources):
    result = queries.player_points(spark, large_sources).toPandas()
    rmse = [
        mean_squared_error(forecast, result.actual_pts) ** 0.5
        for forecast in (result.predicted_pts, result.last_pts)
    ]
    assert rmse[0] <= 0.9 * rmse[1]


def test_return_probabilities_beat_recent_days_baseline(spark, sample_sources):
    result = queries.user_returns(spark, sample_sources).toPandas()
    probability = result.return_probability
    returned = result.returned
    assert area_under_roc(probability, returned) > area_under_roc(
        result.recent_days, returned
    )
    assert mean_squared_error(probability, returned) <= 0.7 * returned.var(ddof=0)


@pytest.mark.parametrize("sources", ["sample", "large"], indirect=True)
def test_hit_forecasts_beat_last_week_baseline(spark, sources):
    result = queries.host_hits(spark, sources).toPandas()
    mae = [
        (forecast - result.actual_hits).abs().mean()
        for forecast in (result.predicted_hits, result.last_week_hits)
    ]
    assert mae[0] <= 0.93 * mae[1]


def test_win_probabilities_beat_best_constant_baseline(spark, large_sources):
    result = queries.home_wins(spark, large_sources).toPandas()
    assert mean_squared_error(
        result.home_win_probability, result.home_won
    ) <= 0.93 * result.home_won.var(ddof=0)


def test_playing_style_inertia_is_close_to_best_kmeans_run(spark, sample_sources):
    result = queries.playing_styles(spark, sample_sources).toPandas()
    averages = result.filter(like="avg_").to_numpy()
    scaled_features = (averages - averages.mean(axis=0)) / averages.std(axis=0)
    best_inertia = min(
        compute_inertia(scaled_features, run_kmeans(scaled_features, 4, seed))
        for seed in range(20)
    )
    assert (
        compute_inertia(scaled_features, result.cluster_id.to_numpy())
        <= 1.05 * best_inertia
    )
