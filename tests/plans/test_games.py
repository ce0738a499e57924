import pytest

from tallyloom.plans.games import jobs, queries, sql
from tallyloom.plans.games.model import FACT_FINDINGS
from tallyloom.sources.raw import read_sources
from tests.support.compare import assert_matches_sql, assert_rows

EXPECTED = {
    queries.fact_load: sql.FACT,
    queries.fact_findings: sql.FACT_FINDINGS,
    queries.fact_with_teams: sql.FACT_WITH_TEAMS,
    queries.fact_rollups: sql.FACT_ROLLUPS,
    queries.player_availability: sql.PLAYER_AVAILABILITY,
    queries.top_scorers: sql.TOP_SCORERS,
    queries.standings: sql.STANDINGS,
    queries.team_stints: sql.TEAM_STINTS,
    queries.score_reconciliation: sql.SCORE_RECONCILIATION,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


def test_fact_load_is_idempotent_ignores_exact_duplicates_and_stores_findings(
    spark, warehouse, odd_sources
):
    details, games = read_sources(spark, odd_sources, "game_details", "games")
    assert_matches_sql(
        jobs.load_fact(warehouse, details.union(details), games.union(games)),
        odd_sources,
        sql.FACT,
    )
    assert_matches_sql(jobs.load_fact(warehouse, details, games), odd_sources, sql.FACT)
    findings = warehouse.read(FACT_FINDINGS)
    assert_matches_sql(findings, odd_sources, sql.FACT_FINDINGS)
    assert_rows(
        findings.select("finding").distinct(),
        [("shared_declared_key",), ("unreadable_minutes",)],
    )
