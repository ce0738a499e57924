import pytest

from tallyloom import cli
from tallyloom.plans.hosts import sql as host_sql
from tallyloom.plans.hosts.model import HOST_CUMULATED
from tallyloom.plans.users import sql as user_sql
from tallyloom.plans.users.model import USER_DEVICE_DAYS
from tests.support.compare import assert_matches_sql
from tests.support.sources import (
    generate_edge_case_tables,
    write_source_parquet,
    write_sources,
)


def test_query_writes_full_result(spark, odd_sources, tmp_path):
    cli.main(
        [
            "query",
            "hosts.daily_metrics",
            "--sources",
            odd_sources,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        odd_sources,
        host_sql.DAILY_METRICS,
    )


def test_refresh_populates_warehouse_and_sql_queries_it(warehouse, odd_sources, capsys):
    path_args = ["--sources", odd_sources, "--output", warehouse.folder.path]
    cli.main(["refresh-activity", *path_args, "--target-day", "2023-01-31"])
    assert_matches_sql(
        warehouse.read(HOST_CUMULATED), odd_sources, host_sql.LISTS_BACKFILL
    )
    cli.main(
        [
            "sql",
            "SELECT max(date) FROM host_cumulated",
            "--warehouse",
            warehouse.folder.path,
        ]
    )
    assert "2023-01-31" in capsys.readouterr().out


def test_build_graph_prints_row_counts(warehouse, odd_sources, capsys):
    path_args = ["--sources", odd_sources, "--output", warehouse.folder.path]
    cli.main(["build-graph", *path_args, "--run", "first", "--parts", "team_vertices"])
    assert "row_count" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    for name in ("web_events", "devices"):
        write_source_parquet(
            tmp_path / "landing" / f"{name}.parquet" / "first.parquet",
            name,
            tables[name],
        )
    cli.main(
        [
            "stream",
            "user-device-days",
            "--sources",
            str(tmp_path / "landing"),
            "--output",
            warehouse.folder.path,
        ]
    )
    sources = write_sources(tmp_path / "sources", **tables)
    assert_matches_sql(warehouse.read(USER_DEVICE_DAYS), sources, user_sql.DEVICE_DAYS)


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "graph.player_pagerank\n      Players' centrality" in capsys.readouterr().out
