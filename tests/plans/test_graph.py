from collections import defaultdict
from math import comb

import pytest

from tallyloom.operators.graph import cliques
from tallyloom.operators.pairs import BLOCK_SIZE, meetings
from tallyloom.plans.graph import jobs, model, queries, reports, sql, teammates
from tallyloom.plans.graph.model import EDGES, PLAYER_EDGE_TYPES, VERTICES
from tallyloom.sources.raw import read_source, read_sources
from tests.support import graphs
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.sources import (
    generate_edge_case_tables,
    exclude_season,
    write_sources,
)

EXPECTED = {
    queries.game_vertices_load: sql.GAME_VERTICES,
    queries.player_vertices_load: sql.PLAYER_VERTICES,
    queries.team_vertices_load: sql.TEAM_VERTICES,
    queries.player_edges_load: sql.PLAYER_EDGES,
    queries.plays_in_edges_load: sql.PLAYS_IN_EDGES,
    queries.plays_on_edges_load: sql.PLAYS_ON_EDGES,
    queries.build: sql.BUILD,
    queries.player_edges_merge: sql.PLAYER_EDGES_MERGE,
    queries.vertex_type_counts: sql.VERTEX_TYPE_COUNTS,
    queries.player_pairs: sql.PLAYER_PAIRS,
    queries.max_points: sql.MAX_POINTS,
    queries.top_partners: sql.TOP_PARTNERS,
    queries.vertex_degrees: sql.VERTEX_DEGREES,
    queries.teammate_triangles: sql.TEAMMATE_TRIANGLES,
}


@pytest.fixture
def network(sources):
    graph = {
        player: {}
        for (player,) in run_sql(
            sources, "SELECT DISTINCT player_id FROM game_details"
        ).fetchall()
    }
    for player, partner, game_count in run_sql(
        sources, sql.TEAMMATE_WEIGHTS
    ).fetchall():
        graph[player][partner] = game_count
    return graph


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


def test_connected_components_match_reference(spark, sources, network):
    expected = [
        (player, min(members), len(members))
        for player, members in graphs.find_connected_components(network).items()
    ]
    assert_rows(queries.teammate_components(spark, sources), expected)


def test_distances_match_bfs_from_highest_degree_player(spark, sources, network):
    paths = (
        graphs.search(
            network, max(sorted(network), key=lambda player: len(network[player]))
        )
        if network
        else {}
    )
    expected = [(player, *paths.get(player, (None, None))) for player in network]
    assert_rows(queries.teammate_distance(spark, sources), expected)


def test_pagerank_matches_exact_solution(spark, sources, network):
    rows = queries.player_pagerank(spark, sources).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (player, sum(network[player].values())) for player in network
    )
    assert {row.player_id: row.score for row in rows} == pytest.approx(
        graphs.pagerank(network), rel=1e-3
    )


def test_communities_approach_louvain_modularity_and_stay_within_components(
    spark, sources, network
):
    rows = queries.player_communities(spark, sources).collect()
    assert sorted(row.player_id for row in rows) == sorted(network)
    members_by_community = defaultdict(set)
    for row in rows:
        members_by_community[row.community_id].add(row.player_id)
    component_by_player = graphs.find_connected_components(network)
    for row in rows:
        community = members_by_community[row.community_id]
        assert (row.community_id, row.community_size) == (
            min(community),
            len(community),
        )
        assert community <= component_by_player[row.player_id]
    actual_modularity = graphs.modularity(
        network, {row.player_id: row.community_id for row in rows}
    )
    assert actual_modularity >= 0.93 * graphs.modularity(
        network, graphs.louvain(network)
    )


def test_distances_can_start_from_any_player(spark, tmp_path):
    detail_rows = [
        {"game_id": game, "team_id": 1, "player_id": player}
        for game, player in [(1, 0), (1, 1), (2, 1), (2, 2)]
    ]
    sources = write_sources(
        tmp_path,
        game_details=[*detail_rows, {"game_id": 2, "team_id": 2, "player_id": 3}],
    )
    expected = [(0, 0, None), (1, 1, 0), (2, 2, 1), (3, None, None)]
    assert_rows(queries.teammate_distance(spark, sources, source=0), expected)


def test_duplicate_and_null_names_are_paired_only_when_distinct_names_is_false(
    spark, tmp_path
):
    detail_rows = [
        {
            "game_id": 1,
            "team_id": 1,
            "team_abbreviation": "AAA",
            "player_id": player,
            "player_name": name,
        }
        for player, name in enumerate(["Ana", "Ana", None])
    ]
    details = read_source(
        spark, write_sources(tmp_path, game_details=detail_rows), "game_details"
    )
    assert_rows(model.compute_pair_totals(details), [])
    expected = [
        (*pair, "shares_team", 1, None, None) for pair in [(1, 0), (2, 0), (2, 1)]
    ]
    assert_rows(model.compute_pair_totals(details, distinct_names=False), expected)


def test_max_points_sorts_descending_with_nulls_first(spark, tmp_path):
    detail_rows = [
        {
            "game_id": 1,
            "team_id": 1,
            "player_id": player,
            "player_name": str(player),
            "pts": points,
        }
        for player, points in enumerate([9, None, 10])
    ]
    result = queries.max_points(
        spark, write_sources(tmp_path, game_details=detail_rows)
    ).collect()
    assert result == [("1", None), ("2", 10), ("0", 9)]


def test_partial_reload_preserves_other_vertex_and_edge_types(
    spark, warehouse, odd_sources
):
    jobs.build_graph(spark, odd_sources, warehouse.folder.path, parts=list(jobs.PARTS))
    before = {table.name: warehouse.read(table) for table in (VERTICES, EDGES)}
    for part in ("player_vertices", "player_edges"):
        jobs.load_graph_part(warehouse, odd_sources, part)
    for table in (VERTICES, EDGES):
        assert_rows(warehouse.read(table), before[table.name])
    assert_matches_sql(
        reports.player_pairs(*before.values()), odd_sources, sql.PLAYER_PAIRS
    )
    assert_matches_sql(
        reports.max_points(*before.values()), odd_sources, sql.MAX_POINTS
    )


def test_merge_season_is_idempotent(spark, warehouse, odd_sources):
    details, games = read_sources(spark, odd_sources, "game_details", "games")
    jobs.load_edges_excluding_season(warehouse, details, games, 2022)
    season_details = details.join(
        jobs.get_season_games(games, 2022), "game_id", "left_semi"
    )
    jobs.merge_season(warehouse, season_details, games, 2022)
    assert_rows(
        jobs.merge_season(warehouse, season_details, games, 2022)
        .select("action")
        .distinct(),
        [("keep",)],
    )
    assert_matches_sql(
        warehouse.read(EDGES, PLAYER_EDGE_TYPES), odd_sources, sql.PLAYER_EDGES
    )


def test_merges_new_season_into_existing_graph(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    sources = write_sources(tmp_path / "all", **tables)
    details, games = read_sources(spark, sources, "game_details", "games")
    with pytest.raises(LookupError, match="load the player edges first"):
        jobs.merge_season(warehouse, details, games, 2022)
    jobs.build_graph(
        spark,
        write_sources(tmp_path / "old", **exclude_season(tables, 2022)),
        warehouse.folder.path,
    )
    jobs.merge_season(warehouse, details, games, 2022)
    assert_matches_sql(
        warehouse.read(EDGES, PLAYER_EDGE_TYPES), sources, sql.PLAYER_EDGES
    )


def lineups(folder, players_by_lineup):
    detail_rows = [
        {
            "game_id": game,
            "team_id": team,
            "player_id": player,
            "player_name": str(player),
        }
        for (game, team), players in players_by_lineup.items()
        for player in players
    ]
    return write_sources(folder, game_details=detail_rows)


@pytest.mark.parametrize(
    "query", [queries.top_partners, queries.vertex_degrees, queries.teammate_triangles]
)
def test_grouping_players_with_identical_lineups_matches_per_player_results(
    spark, tmp_path, query
):
    overlapping_lineups = {
        (1, 1): range(9),
        (1, 2): range(7, 14),
        (2, 1): range(4, 12),
        (3, 3): [0, 1, 12, 13, 20],
    }
    sources = lineups(
        tmp_path, {**overlapping_lineups, (4, 1): range(30, 37), (5, 1): [40]}
    )
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


def test_game_exceeding_block_size_produces_all_edges(spark, tmp_path):
    sources = lineups(tmp_path, {(1, 1): range(BLOCK_SIZE + 10), (2, 1): range(3)})
    assert_matches_sql(
        queries.player_edges_load(spark, sources), sources, sql.PLAYER_EDGES
    )


LARGE_GAME_SIZE = 20_000


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.top_partners, [(1, 0, 1), (2, 1, 1), (3, 3, 1)]),
        (queries.vertex_degrees, [(1, 1, LARGE_GAME_SIZE - 1, 1, 0)]),
        (
            queries.teammate_triangles,
            [(LARGE_GAME_SIZE - 1, comb(LARGE_GAME_SIZE - 1, 2), 1.0)],
        ),
        (queries.teammate_distance, [(1, 9)]),
        (queries.player_communities, [(0, LARGE_GAME_SIZE + 1)]),
    ],
)
def test_large_lineup_avoids_pairwise_expansion(
    spark, tmp_path, monkeypatch, query, expected
):
    input_row_counts = []

    def spy_on_meetings(df, *args):
        input_row_counts.append(df.count())
        return meetings(df, *args)

    for module in (cliques, teammates):
        monkeypatch.setattr(module, "meetings", spy_on_meetings)
    sources = lineups(
        tmp_path,
        {(1, 1): range(LARGE_GAME_SIZE), (1, 2): [-1], (2, 1): [9, LARGE_GAME_SIZE]},
    )
    assert_rows(
        query(spark, sources).filter("player_id = 2").drop("player_id"), expected
    )
    assert sum(input_row_counts) < 10
