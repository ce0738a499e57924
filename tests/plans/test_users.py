from datetime import date, datetime

import pytest

from tallyloom.functions.event_time import event_date, is_late
from tallyloom.plans.users import jobs, queries, reports, sql
from tallyloom.plans.users.model import (
    USER_ACTIVITY_WORDS,
    USER_DEVICE_DAYS,
    USER_DEVICES_CUMULATED,
)
from tallyloom.sources.raw import read_source
from tests.support import graphs
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.sources import write_sources

EXPECTED = {
    queries.device_days_load: sql.DEVICE_DAYS,
    queries.device_days_refresh: sql.DEVICE_DAYS_REFRESH,
    queries.first_seen: sql.FIRST_SEEN,
    queries.lists_backfill: sql.LISTS_BACKFILL,
    queries.lists_increment: sql.LISTS_INCREMENT,
    queries.lists_late_repair: sql.LISTS_LATE_REPAIR,
    queries.activity_bits: sql.ACTIVITY_BITS,
    queries.list_bits: sql.LIST_BITS,
    queries.words_roll: sql.ROLLING_BITMASKS,
    queries.growth_accounting: sql.GROWTH_ACCOUNTING,
    queries.retention_cohorts: sql.RETENTION_COHORTS,
    queries.rolling_active_users: sql.ROLLING_ACTIVE_USERS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


@pytest.fixture
def events(spark, odd_sources):
    return read_source(spark, odd_sources, "web_events")


@pytest.fixture
def devices(spark, odd_sources):
    return read_source(spark, odd_sources, "devices")


def test_identity_groups_match_user_device_connected_components(spark, sources):
    edges = run_sql(
        sources,
        "SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL",
    ).fetchall()
    groups = [
        [("user", user)] + [("device", device)] * (device is not None)
        for user, device in edges
    ]
    expected = []
    for component in set(
        graphs.find_connected_components(
            graphs.build_graph_from_groups(groups)
        ).values()
    ):
        users = [
            vertex_id for vertex_type, vertex_id in component if vertex_type == "user"
        ]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert_rows(queries.identity_groups(spark, sources), expected)


def test_device_days_load_is_idempotent(warehouse, events, devices, odd_sources):
    for _ in range(2):
        jobs.load_device_days(warehouse, events, devices)
    assert_matches_sql(warehouse.read(USER_DEVICE_DAYS), odd_sources, sql.DEVICE_DAYS)


def test_incremental_bitmask_load_needs_only_current_day_events_and_is_idempotent(
    warehouse, events, odd_sources
):
    day = date(2023, 1, 31)
    jobs.build_bitmask_loader(warehouse, events).seed(date(2023, 1, 30))
    for _ in range(2):
        jobs.build_bitmask_loader(
            warehouse, events.filter(event_date() == day)
        ).advance(day)
    assert_matches_sql(
        reports.compute_bitmask_metrics(warehouse.read(USER_ACTIVITY_WORDS, [day])),
        odd_sources,
        sql.ROLLING_BITMASKS,
    )


def test_list_repair_matches_full_backfill_and_rerun_is_noop(
    warehouse, events, devices, odd_sources
):
    jobs.build_lists_loader(warehouse, events.filter(~is_late()), devices).backfill(
        date(2023, 2, 1)
    )
    changes = jobs.repair_lists(warehouse, events.filter(is_late()), devices)
    assert_rows(changes.select("action").distinct(), [("insert",), ("update",)])
    assert_rows(jobs.repair_lists(warehouse, events.filter(is_late()), devices), [])
    assert_matches_sql(
        warehouse.read(USER_DEVICES_CUMULATED), odd_sources, sql.LISTS_BACKFILL
    )


@pytest.mark.parametrize("query", [queries.activity_bits, queries.list_bits])
def test_bitmask_includes_current_day_only_when_enabled(spark, tmp_path, query):
    visits = [
        {"user_id": day, "device_id": 1, "event_time": datetime(2023, 1, day)}
        for day in (24, 31)
    ]
    sources = write_sources(
        tmp_path, web_events=visits, devices=[{"device_id": 1, "browser_type": "Lynx"}]
    )
    columns = "user_id", "datelist_int", "dim_is_monthly_active", "dim_is_weekly_active"
    assert_rows(
        query(spark, sources).select(*columns),
        [("24", 2**25, True, True), ("31", 0, False, False)],
    )
    with_current_day = query(spark, sources, with_current_day=True).select(*columns)
    assert_rows(
        with_current_day, [("24", 2**24, True, False), ("31", 2**31, True, True)]
    )
