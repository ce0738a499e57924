from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import size, udf

from tallyloom import cli
from tallyloom.plans.games import sql as games_sql
from tallyloom.plans.games.jobs import load_fact
from tallyloom.plans.games.model import FACT_FINDINGS, GAME_FACT
from tallyloom.plans.graph import sql as graph_sql
from tallyloom.plans.graph.jobs import PARTS, build_graph, merge_season
from tallyloom.plans.graph.model import EDGES, VERTICES
from tallyloom.plans.hosts import sql as hosts_sql
from tallyloom.plans.hosts.jobs import rebuild_arrays
from tallyloom.plans.hosts.model import HOST_ACTIVITY_REDUCED, HOST_CUMULATED
from tallyloom.plans.loaders import refresh
from tallyloom.plans.steps import run_pending_steps
from tallyloom.plans.upkeep import catalog, queries, rebuild, sql
from tallyloom.plans.upkeep.daily import (
    build_activity_loaders,
    build_daily_summary,
    refresh_activity,
    repair_activity,
)
from tallyloom.plans.upkeep.purge import PURGED_TABLES, purge_users
from tallyloom.plans.upkeep.season import add_season
from tallyloom.plans.users.jobs import load_device_days, build_bitmask_loader
from tallyloom.plans.users.model import USER_DEVICES_CUMULATED
from tallyloom.sources.files import Folder
from tallyloom.sources.raw import read_source, read_sources
from tallyloom.sources.scratch import get_checkpoint_dir
from tallyloom.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.sources import (
    generate_edge_case_tables,
    exclude_season,
    write_sources,
)

EXPECTED = {
    queries.daily_refresh: sql.DAILY_REFRESH,
    queries.late_repair: sql.DAILY_REFRESH,
    queries.rebuild: sql.REBUILD,
    queries.season_refresh: sql.SEASON_REFRESH,
    queries.report_totals: sql.REPORT_TOTALS,
    queries.crawler_purge: sql.CRAWLER_PURGE,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


def test_interrupted_refresh_is_atomic_per_day_and_resumes(
    spark, warehouse, odd_sources
):
    day = date(2023, 1, 31)
    previous_day = date(2023, 1, 30)
    job_args = (spark, odd_sources, warehouse.folder.path, day, previous_day)
    refresh_activity(*job_args, stop_after=(USER_DEVICES_CUMULATED.name, day))
    for table in (HOST_CUMULATED, USER_DEVICES_CUMULATED):
        assert_rows(warehouse.read(table).agg(F.max("date")), [(previous_day,)])
    assert_rows(
        warehouse.read(HOST_ACTIVITY_REDUCED).select(size("hit_array")).distinct(),
        [(30,)],
    )
    refresh_activity(*job_args)
    assert_matches_sql(
        build_daily_summary(warehouse, date(2023, 1, 1), day),
        odd_sources,
        sql.DAILY_REFRESH,
    )


def test_failed_rebuild_resumes_and_all_tables_match_sql(
    spark, warehouse, odd_sources, monkeypatch
):
    def raise_storage_error(*args):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr(rebuild, "stage_fact", raise_storage_error)
        rebuild.rebuild_warehouse(spark, odd_sources, warehouse.folder.path)
    assert_rows(warehouse.read(USER_DEVICES_CUMULATED), [])

    rebuild.rebuild_warehouse(spark, odd_sources, warehouse.folder.path)
    assert len(warehouse.folder.children(HOST_CUMULATED.name)) == 1
    for table in catalog.TABLES:
        assert_matches_sql(
            warehouse.read(table), odd_sources, sql.REBUILT_TABLES[table.name]
        )


def test_completed_steps_rerun_only_with_new_run_name(warehouse):
    steps = {"first": list, "second": list}
    assert run_pending_steps(warehouse, "monday", steps) == ["first", "second"]
    assert run_pending_steps(warehouse, "monday", steps) == []
    assert run_pending_steps(warehouse, "tuesday", steps) == ["first", "second"]


def test_refresh_resumes_from_rebuilt_arrays_and_preserves_earlier_months(
    spark, warehouse, odd_sources
):
    rebuild_arrays(
        warehouse,
        read_source(spark, odd_sources, "web_events").filter(
            "event_time < '2023-01-31'"
        ),
    )
    refresh_activity(spark, odd_sources, warehouse.folder.path, date(2023, 1, 31))
    assert "2022-12-01" in warehouse.partitions(HOST_ACTIVITY_REDUCED)
    through_january_sql = (
        f"FROM ({hosts_sql.ARRAYS_BACKFILL}) WHERE month < DATE '2023-02-01'"
    )
    assert_matches_sql(
        warehouse.read(HOST_ACTIVITY_REDUCED), odd_sources, through_january_sql
    )


def test_list_backfill_stops_at_latest_loaded_device_day(spark, warehouse, odd_sources):
    events, devices = read_sources(spark, odd_sources, "web_events", "devices")
    load_device_days(warehouse, events.filter("event_time < '2023-01-31'"), devices)
    refresh_activity(spark, odd_sources, warehouse.folder.path, date(2023, 1, 31))
    assert_matches_sql(
        build_daily_summary(warehouse, date(2023, 1, 1), date(2023, 1, 31)),
        odd_sources,
        sql.DAILY_REFRESH,
    )


@pytest.fixture
def activity_of(spark, tmp_path):
    """Return a factory that writes edge-case sources with filtered events and loads all their activity tables."""

    def build(name, event_filter):
        tables = generate_edge_case_tables(seed=7)
        day = date(2023, 1, 31)
        sources = write_sources(
            tmp_path / name,
            **tables | {"web_events": [*filter(event_filter, tables["web_events"])]},
        )
        warehouse = Warehouse(spark, str(tmp_path / name / "warehouse"))
        refresh_activity(spark, sources, warehouse.folder.path, day)
        build_bitmask_loader(
            warehouse, read_source(spark, sources, "web_events")
        ).backfill(day)
        return sources, warehouse

    return build


def test_single_repair_matches_full_backfill_for_all_activity_tables(activity_of):
    def is_on_time(event):
        return not event["event_time"] or event["loaded_at"] <= event[
            "event_time"
        ] + timedelta(1)

    (sources, expected), (_, repaired) = activity_of("all", bool), activity_of(
        "punctual", is_on_time
    )
    initial_version = repaired.version
    path_args = ["--sources", sources, "--output", repaired.folder.path]
    cli.main(["repair-activity", *path_args, "--loaded-after", "2020-01-01"])
    assert repaired.version == initial_version + 1
    for table in PURGED_TABLES:
        assert_rows(repaired.read(table), expected.read(table))


def test_purged_users_are_fully_removed_and_not_restored_by_repair(spark, activity_of):
    sources, purged = activity_of("all", bool)
    purge_ids = sorted(
        {
            event.get("user_id")
            for event in generate_edge_case_tables(seed=7)["web_events"]
        }
        - {None}
    )[::2]
    _, expected = activity_of(
        "spared", lambda event: event.get("user_id") not in purge_ids
    )
    for user_ids in purge_ids[:2], purge_ids, purge_ids:
        users = spark.createDataFrame(
            [(user_id,) for user_id in [*user_ids, None]], "user_id BIGINT"
        )
        changes = purge_users(spark, sources, purged.folder.path, users)
    assert changes.filter("deleted + updated > 0").isEmpty()
    repair_activity(spark, sources, purged.folder.path)
    for table in PURGED_TABLES:
        assert_rows(purged.read(table), expected.read(table))


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Return a function that reports the number of full scans of an edge-case source since the test started."""
    tables = generate_edge_case_tables(seed=7)
    read_parquet = DataFrameReader.parquet
    rows_read = {
        f"{name}.parquet": spark.sparkContext.accumulator(0) for name in tables
    }

    def read_with_row_counter(reader, *paths):
        df = read_parquet(reader, *paths)
        accumulator = rows_read.get(paths[0].rpartition("/")[2])
        if accumulator is None:
            return df
        return df.filter(
            udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_with_row_counter)
    return lambda name: rows_read[f"{name}.parquet"].value / len(tables[name])


def test_multi_day_refresh_scans_events_twice_and_matches_backfill(
    spark, warehouse, odd_sources, scans_of
):
    day = date(2023, 2, 1)
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    entries_before = checkpoint_dir.children("")
    refresh_activity(spark, odd_sources, warehouse.folder.path, day, date(2023, 1, 30))
    assert (scans_of("web_events"), scans_of("devices")) == (2, 1)
    assert checkpoint_dir.children("") == entries_before

    backfilled = Warehouse.scratch(spark)
    refresh(
        build_activity_loaders(
            backfilled, *read_sources(spark, odd_sources, "web_events", "devices")
        ),
        day,
    )
    for table in PURGED_TABLES:
        assert_rows(warehouse.read(table), backfilled.read(table))


def test_crawler_purge_scans_events_once_per_step(spark, odd_sources, scans_of):
    changes = queries.crawler_purge(spark, odd_sources, marker="Neil")
    assert_matches_sql(
        changes, odd_sources, sql.CRAWLER_PURGE.replace("'Bot'", "'Neil'")
    )
    # One scan each to load the user tables, load the host tables, identify crawlers, and purge them.
    assert scans_of("web_events") == 4


def test_purge_preserves_anonymous_and_duplicate_hits_and_reports_unchanged_months(
    spark, warehouse, tmp_path
):
    jan_1 = datetime(2023, 1, 1)
    jan_2 = datetime(2023, 1, 2)
    feb_1 = datetime(2023, 2, 1)
    # Synthetic data: user 1 is purged, and every event is duplicated.
    hits = [
        (1, "", jan_1),
        (2, "", jan_1),
        (None, "", jan_1),
        (1, "", jan_2),
        (None, "", jan_2),
        (1, "own", jan_1),
    ]
    hits += [(2, "other", jan_2), (2, "", feb_1), (1, None, feb_1), (1, "other", None)]
    events = [
        {"user_id": user, "host": host, "event_time": time, "loaded_at": feb_1}
        for user, host, time in hits * 2
    ]
    sources = write_sources(tmp_path / "sources", web_events=events)
    rebuild_arrays(warehouse, read_source(spark, sources, "web_events"))
    users = spark.createDataFrame([(1,), (1,), (None,), (3,)], "user_id BIGINT")
    for january_counts in (1, 1, 1), (0, 0, 2):
        changes = purge_users(spark, sources, warehouse.folder.path, users)
        assert_rows(
            changes.drop("table_name"),
            [(jan_1.date(), *january_counts), (feb_1.date(), 0, 0, 1)],
        )
    expected = [
        ("", [4.0, 2.0], [1.0, 0.0]),
        ("other", [0.0, 2.0], [0.0, 1.0]),
        ("", [2.0], [1.0]),
    ]
    assert_rows(warehouse.read(HOST_ACTIVITY_REDUCED).drop("month"), expected)


@pytest.mark.parametrize("merged", [False, True])
def test_rerunning_interrupted_season_load_matches_full_build(
    spark, warehouse, odd_sources, tmp_path, merged
):
    initial_sources = write_sources(
        tmp_path / "earlier", **exclude_season(generate_edge_case_tables(seed=7), 2022)
    )
    build_graph(spark, initial_sources, warehouse.folder.path, parts=list(PARTS))
    load_fact(warehouse, *read_sources(spark, initial_sources, "game_details", "games"))
    if merged:
        merge_season(
            warehouse, *read_sources(spark, odd_sources, "game_details", "games"), 2022
        )
    initial_version = warehouse.version
    add_season(
        spark, odd_sources, warehouse.folder.path, 2022, stop_after=VERTICES.name
    )
    assert warehouse.version == initial_version
    for _ in range(2):
        cli.main(
            [
                "add-season",
                "--sources",
                odd_sources,
                "--output",
                warehouse.folder.path,
                "--season",
                "2022",
            ]
        )
    assert_matches_sql(warehouse.read(GAME_FACT), odd_sources, games_sql.FACT)
    assert_matches_sql(
        warehouse.read(FACT_FINDINGS), odd_sources, games_sql.FACT_FINDINGS
    )
    assert_matches_sql(
        warehouse.read(VERTICES), odd_sources, sql.REBUILT_TABLES["vertices"]
    )
    all_edges_sql = (
        f"{sql.REBUILT_TABLES['edges']} UNION ALL ({graph_sql.PLAYS_ON_EDGES})"
    )
    assert_matches_sql(warehouse.read(EDGES), odd_sources, all_edges_sql)


def test_report_error_names_missing_table(warehouse, tmp_path):
    with pytest.raises(LookupError, match="vertices"):
        cli.main(
            [
                "report",
                "vertex_types",
                "--warehouse",
                warehouse.folder.path,
                "--output",
                str(tmp_path / "out"),
            ]
        )
    assert not (tmp_path / "out").exists()
