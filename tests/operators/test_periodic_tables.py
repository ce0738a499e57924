"""Backfills are set-based, so each is checked against the sequence of incremental updates that defines it."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, dayofmonth, lit

from tallyloom.operators.activity_words import ActivityBitmasks
from tallyloom.operators.cumulative import CumulativeSpec
from tallyloom.operators.date_lists import DateLists
from tallyloom.operators.month_arrays import MonthArrays
from tallyloom.sources.scratch import checkpoint
from tests.support.compare import assert_rows

CAREER = CumulativeSpec(
    ("id",), "year", appended=("works",), carried=("name",), recency="idle"
)
ARRAYS = MonthArrays(("id",), {"hit_array": "hits"})
START = date(2022, 12, 30)


@pytest.fixture
def years(spark):
    rows = [
        ("a", 1, ["x"], "Ann"),
        ("a", 3, ["z", "y"], None),
        ("b", 2, ["w"], None),
        ("b", 9, ["v"], "Bo"),
    ]
    return spark.createDataFrame(
        rows, "id STRING, year INT, works ARRAY<STRING>, name STRING"
    )


@pytest.fixture
def days(spark):
    offsets = [("a", 0), ("a", 0), ("a", 2), ("", 1), ("b", 3), ("b", 40)]
    return spark.createDataFrame(
        [(key, START + timedelta(offset)) for key, offset in offsets],
        "id STRING, date DATE",
    )


def assert_incremental_matches_backfill(spec, activity, period_column, periods):
    backfill = checkpoint(spec.snapshots(activity, periods[-1]))
    snapshot = backfill.limit(0)
    for period in periods:
        snapshot = checkpoint(spec.advance(snapshot, activity, period))
        assert_rows(backfill.filter(col(period_column) == period), snapshot)
        assert_rows(spec.snapshot(activity, period), snapshot)


def test_snapshots_append_arrays_carry_values_forward_and_fill_gaps(years):
    assert_rows(
        CAREER.snapshots(years, 3).select(
            "id", "year", "works", "name", "is_active", "idle"
        ),
        [
            ("a", 1, ["x"], "Ann", True, 0),
            ("a", 2, ["x"], "Ann", False, 1),
            ("a", 3, ["x", "z", "y"], "Ann", True, 0),
            ("b", 2, ["w"], None, True, 0),
            ("b", 3, ["w"], None, False, 1),
        ],
    )


def test_yearly_incremental_updates_match_backfill(years):
    assert_incremental_matches_backfill(CAREER, years, "year", range(1, 5))


@pytest.mark.parametrize(
    "shape", [DateLists(("id",), "days"), ActivityBitmasks(("id",), "word")]
)
def test_daily_incremental_updates_match_backfill(days, shape):
    assert_incremental_matches_backfill(
        shape, days, "date", [START + timedelta(offset) for offset in range(4)]
    )


def test_bitmask_is_dropped_when_last_active_day_expires(days):
    bitmasks = ActivityBitmasks(("id",), "word")
    activity = days.filter("id = ''")
    last_snapshot = bitmasks.snapshot(activity, START + timedelta(32))
    assert_rows(last_snapshot.select("word"), [(1,)])
    assert_rows(bitmasks.advance(last_snapshot, activity, START + timedelta(33)), [])


def test_month_arrays_handle_missing_repeated_and_late_days(spark):
    rows = [
        ("a", date(2023, 1, 3), 5),
        ("a", date(2023, 1, 5), 2),
        ("b", date(2023, 1, 5), 1),
    ]
    daily = spark.createDataFrame(rows, "id STRING, date DATE, hits BIGINT")
    backfill = ARRAYS.build(daily, lit(5))
    assert_rows(
        backfill.drop("month"),
        [("a", [0.0, 0.0, 5.0, 0.0, 2.0]), ("b", [0.0, 0.0, 0.0, 0.0, 1.0])],
    )
    patched = backfill.limit(0)
    for day in (5, 5, 3):
        patched = ARRAYS.patch(
            patched, daily.filter(dayofmonth("date") == day), lit(day)
        )
    assert_rows(patched, backfill)
    assert_rows(
        ARRAYS.to_daily(backfill).filter("hits > 0"),
        daily.withColumn("hits", col("hits").cast("float")),
    )
