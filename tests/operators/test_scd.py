import pytest
from pyspark.sql.functions import col

from tallyloom.operators.scd import Scd2Spec
from tallyloom.sources.scratch import checkpoint
from tests.support.compare import assert_rows

GRADES = Scd2Spec(("id",), tracked=("grade",))

# Each entity's grade in periods 1 to 5: '?' is a null grade, and a space is a period without a snapshot.
TIMELINES = {
    "returns": "aabaa",
    "nulls": "??a??",
    "gap": "aa aa",
    "late": "    b",
    "gone": "b    ",
}


@pytest.fixture
def snapshots(spark):
    rows = [
        (key, None if grade == "?" else grade, period, period)
        for key, timeline in TIMELINES.items()
        for period, grade in enumerate(timeline, 1)
        if grade != " "
    ]
    return checkpoint(
        spark.createDataFrame(
            rows, "id STRING, grade STRING, start_date INT, end_date INT"
        )
    )


def test_backfill_splits_versions_at_changes_and_gaps_but_not_between_nulls(snapshots):
    assert_rows(
        GRADES.backfill(snapshots),
        [
            *[("returns", "a", 1, 2), ("returns", "b", 3, 3), ("returns", "a", 4, 5)],
            *[("nulls", None, 1, 2), ("nulls", "a", 3, 3), ("nulls", None, 4, 5)],
            *[
                ("gap", "a", 1, 2),
                ("gap", "a", 4, 5),
                ("late", "b", 5, 5),
                ("gone", "b", 1, 1),
            ],
        ],
    )


def test_incremental_merge_is_idempotent_and_matches_backfill(snapshots):
    history = snapshots.limit(0)
    for period in (1, 2, 3, 3, 4, 5, 5):
        history = checkpoint(
            GRADES.advance(
                history, snapshots.filter(col("start_date") == period), period
            )
        )
        assert_rows(
            history, GRADES.backfill(snapshots.filter(col("start_date") <= period))
        )


def test_only_collapsed_history_has_overlapping_intervals(snapshots):
    assert_rows(GRADES.overlaps(GRADES.backfill(snapshots)), [])
    assert_rows(
        GRADES.overlaps(GRADES.collapse(snapshots)),
        [("returns", 1, 5, 3, 3), ("nulls", 1, 5, 3, 3)],
    )


def test_changes_are_classified_as_inserts_updates_and_deletes(spark, snapshots):
    before = spark.createDataFrame(
        [("x", "a", 1, 2), ("x", "b", 3, 5), ("y", None, 1, 5)], snapshots.schema
    )
    after = spark.createDataFrame(
        [("x", "a", 1, 3), ("x", "b", 4, 5), ("y", None, 1, 5)], snapshots.schema
    )
    expected = [
        ("x", 1, "update", "a", 3),
        ("x", 3, "delete", "b", 5),
        ("x", 4, "insert", "b", 5),
    ]
    assert_rows(GRADES.changes(before, after), expected)


def test_point_in_time_join_returns_one_row_per_fact_across_bins(spark, snapshots):
    history = spark.createDataFrame(
        [("x", "a", -9, 7), ("x", "b", 8, 8), ("x", "c", 10, 40)], snapshots.schema
    )
    facts = spark.createDataFrame(
        [("x", period) for period in range(-12, 43)], "id STRING, period INT"
    )
    grades = {
        period: row.grade
        for row in history.collect()
        for period in range(row.start_date, row.end_date + 1)
    }
    expected = [("x", period, grades.get(period)) for period in range(-12, 43)]
    assert_rows(GRADES.as_of(facts, history, col("period")), expected)
