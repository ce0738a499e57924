from datetime import date

import pytest

from tallyloom.functions.event_time import event_date, is_late
from tallyloom.plans.hosts import jobs, queries, sql
from tallyloom.plans.hosts.model import HOST_ACTIVITY_REDUCED, HOST_CUMULATED
from tallyloom.sources.raw import read_source
from tests.support.compare import assert_matches_sql

EXPECTED = {
    queries.daily_metrics: sql.DAILY_METRICS,
    queries.lists_backfill: sql.LISTS_BACKFILL,
    queries.lists_increment: sql.LISTS_SNAPSHOT,
    queries.lists_snapshot: sql.LISTS_SNAPSHOT,
    queries.arrays_backfill: sql.ARRAYS_BACKFILL,
    queries.arrays_upsert: sql.ARRAYS_UPSERT,
    queries.arrays_late_repair: sql.ARRAYS_LATE_REPAIR,
    queries.activity_streaks: sql.ACTIVITY_STREAKS,
    queries.arrays_daily_totals: sql.ARRAYS_DAILY_TOTALS,
    queries.traffic_spikes: sql.TRAFFIC_SPIKES,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


@pytest.fixture
def events(spark, odd_sources):
    return read_source(spark, odd_sources, "web_events")


def test_incremental_load_needs_only_current_day_events_and_is_idempotent(
    warehouse, events, odd_sources
):
    day = date(2023, 1, 31)
    for build_loader in (jobs.lists_loader, jobs.arrays_loader):
        build_loader(warehouse, events).backfill(date(2023, 1, 30))
        for _ in range(2):
            build_loader(warehouse, events.filter(event_date() == day)).advance(day)
    assert_matches_sql(warehouse.read(HOST_CUMULATED), odd_sources, sql.LISTS_BACKFILL)
    assert_matches_sql(
        warehouse.read(HOST_ACTIVITY_REDUCED),
        odd_sources,
        sql.monthly_arrays_sql("2023-01-31"),
    )


def test_array_repair_includes_late_events_and_is_idempotent(
    warehouse, events, odd_sources
):
    jobs.rebuild_arrays(warehouse, events.filter(~is_late()), whole_months=True)
    for _ in range(2):
        jobs.repair_arrays(warehouse, events)
        assert_matches_sql(
            warehouse.read(HOST_ACTIVITY_REDUCED),
            odd_sources,
            sql.ARRAYS_OF_WHOLE_MONTHS,
        )


def test_repair_of_daily_loaded_table_stops_at_latest_loaded_day(
    warehouse, events, odd_sources
):
    jobs.arrays_loader(warehouse, events.filter(~is_late())).backfill(date(2023, 1, 22))
    jobs.repair_arrays(warehouse, events)
    assert_matches_sql(
        warehouse.read(HOST_ACTIVITY_REDUCED),
        odd_sources,
        sql.monthly_arrays_sql("2023-01-22"),
    )
