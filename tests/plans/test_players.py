import pytest

from tallyloom.plans.players import jobs, queries, sql
from tallyloom.plans.players.model import PLAYER_HISTORY, PLAYERS
from tallyloom.sources.raw import read_source
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.sources import write_sources

EXPECTED = {
    queries.cumulative_backfill: sql.CUMULATIVE_BACKFILL,
    queries.cumulative_increment: sql.CUMULATIVE_INCREMENT,
    queries.history_backfill: sql.HISTORY_BACKFILL,
    queries.history_increment: sql.HISTORY_INCREMENT,
    queries.yearly_refresh: sql.YEARLY_REFRESH,
    queries.scoring_streaks: sql.SCORING_STREAKS,
    queries.status_changes: sql.STATUS_CHANGES,
    queries.career_growth: sql.CAREER_GROWTH,
    queries.unnest_seasons: sql.UNNEST_SEASONS,
    queries.season_coverage: sql.SEASON_COVERAGE,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


def test_interrupted_refresh_is_atomic_per_season_and_rerun_matches_backfill(
    spark, warehouse, odd_sources
):
    job_args = (spark, odd_sources, warehouse.folder.path, 2023, 2021)
    jobs.refresh_players(*job_args, stop_after=(PLAYERS.name, 2022))
    assert warehouse.partitions(PLAYERS)[-1] == "2021"
    for _ in range(2):
        jobs.refresh_players(*job_args)
        assert warehouse.version == len(warehouse.folder.children(PLAYERS.name)) == 3
    assert_matches_sql(warehouse.read(PLAYERS), odd_sources, sql.CUMULATIVE_BACKFILL)
    assert_matches_sql(
        warehouse.read(PLAYER_HISTORY), odd_sources, sql.history_sql(2023)
    )


def test_career_growth_is_sorted_by_season_then_growth_desc_nulls_first(
    spark, odd_sources
):
    rows = queries.career_growth(spark, odd_sources).collect()
    sort_keys = [
        (row.current_season, row.growth is not None, -(row.growth or 0)) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_supports_player_filter_and_custom_scoring_thresholds(
    spark, warehouse, tmp_path
):
    rows = [("Ana", 1996, 0), ("Ana", 1999, 12), ("Bo", 1996, 5)]
    sources = write_sources(
        tmp_path,
        player_seasons=[
            dict(zip(("player_name", "season", "pts"), row)) for row in rows
        ],
    )
    assert_rows(
        queries.career_growth(spark, sources, at=[2001], name="Ana"),
        [(2001, "Ana", 12.0)],
    )
    thresholds = {"star": 20, "good": 15, "average": 10}
    snapshot = jobs.build_players_loader(
        warehouse, read_source(spark, sources, "player_seasons"), floors=thresholds
    ).seed(2001)
    actual = snapshot.select("player_name", "scoring_class", "year_since_last_season")
    assert_rows(actual, [("Ana", "average", 2), ("Bo", "bad", 5)])
