"""Test that operators that split large groups return exactly the same results as a single task."""

import random
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id

from tallyloom.operators.dedupe import deduplicate_by_key
from tallyloom.operators.pairs import meetings
from tallyloom.operators.partitioning import flag_possible_duplicates
from tallyloom.operators.runs import find_runs
from tallyloom.operators.sessions import merge_sessions, build_partial_sessions
from tests.support.compare import assert_rows


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_generates_each_pair_once_for_any_block_size(spark, block_size):
    groups = {"hot": range(-20, 25), "small": range(3), "single": range(1)}
    rows = [
        (name, member) for name, members in groups.items() for member in members
    ] * 2
    members = spark.createDataFrame(rows, "name STRING, id BIGINT")
    pairs = meetings(members, ["name"], "id", DataFrame.distinct, block_size).select(
        "name", "low.id", "high.id"
    )
    assert_rows(
        pairs,
        [
            (name, *pair)
            for name, members in groups.items()
            for pair in combinations(members, 2)
        ],
    )


def test_hot_group_pairs_are_distributed_across_partitions(spark):
    pairs = meetings(
        spark.range(600).withColumn("name", lit("hot")), ["name"], "id", block_size=50
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 599 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_recurring_pairs_are_colocated_in_few_partitions(spark):
    members = spark.range(1000).selectExpr(
        "id AS game", "explode(sequence(id % 50 * 3, id % 50 * 3 + 2)) AS id"
    )
    pair_partitions = (
        meetings(members, ["game"], "id")
        .select("low.id", "high.id", spark_partition_id())
        .collect()
    )
    assert len(pair_partitions) == 1000 * 3
    assert len(set(pair_partitions)) < 1.2 * 50 * 3


def test_groups_with_identical_members_are_distributed_across_partitions(spark):
    members = spark.range(1000).selectExpr("id AS game", "explode(array(1, 2)) AS id")
    partition_sizes = (
        meetings(members, ["game"], "id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 1000
    assert max(row["count"] for row in partition_sizes) < 500


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_flags_all_duplicates_for_any_bitmap_size(spark, words):
    duplicate_keys = [(None, None), (None, "a"), *((i, "a") for i in range(200))]
    rows = duplicate_keys * 2 + [(i, "b") for i in range(200)]
    flagged = flag_possible_duplicates(
        spark.createDataFrame(rows, "id INT, kind STRING"), ["id", "kind"], words
    )
    assert_rows(flagged.drop("_may_repeat"), rows)
    assert_rows(
        flagged.filter("kind IS DISTINCT FROM 'b'"),
        [(*key, True) for key in duplicate_keys] * 2,
    )


def test_in_place_deduplication_removes_duplicates_without_shuffling_unique_rows(spark):
    key_expr = "CASE WHEN id < 2 THEN NULL WHEN id < 5 THEN 2 ELSE id END AS key"
    df = spark.range(0, 400, numPartitions=4).selectExpr(
        key_expr, "nullif(id, 4) AS points"
    )
    deduplicated = deduplicate_by_key(df, ["key"], [desc("points")], in_place=True)
    assert_rows(deduplicated, [(None, 1), (2, 3), *((i, i) for i in range(5, 400))])
    row_partitions = deduplicated.select("points", spark_partition_id()).collect()
    assert all(
        partition_id == points // 100
        for points, partition_id in row_partitions
        if points >= 5
    )


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
def test_runs_are_merged_across_chunks(spark, chunk_size):
    rng = random.Random(chunk_size)
    sequences = {
        "mixed": rng.choices("aaab", k=200),
        "constant": "a" * 30,
        "single": "b",
    }
    expected = []
    for key, values in sequences.items():
        runs = [
            (value, list(steps))
            for value, steps in groupby(range(len(values)), values.__getitem__)
        ]
        for run_id, (value, steps) in enumerate(runs, 1):
            expected.append(
                (
                    key,
                    run_id,
                    value,
                    run_id == len(runs),
                    steps[0],
                    steps[-1],
                    len(steps),
                    sum(steps),
                )
            )
    rows = [
        (key, step, value)
        for key, values in sequences.items()
        for step, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "key STRING, step INT, value STRING")
    result = find_runs(
        df,
        ["key"],
        ["step"],
        "value",
        floor(col("step") / chunk_size),
        {"total": col("step")},
    )
    assert_rows(result, expected)


def test_deduplication_is_independent_of_partitioning(spark):
    rows = [
        (1, None, "z"),
        (1, 5, None),
        (1, 5, "a"),
        (1, 5, "B"),
        (2, None, None),
        (2, None, None),
    ]
    df = spark.createDataFrame(rows, "key INT, points INT, note STRING")
    for num_partitions in (1, 5):
        deduplicated = deduplicate_by_key(
            df.repartition(num_partitions), ["key"], [desc("points")]
        )
        assert_rows(deduplicated, [(1, 5, "a"), (2, None, None)])


def test_late_event_merges_two_stored_sessions(spark):
    start = datetime(2023, 1, 1, 23, 30)

    def make_partial_sessions(*minutes):
        events = spark.createDataFrame(
            [(1, start + timedelta(minutes=m)) for m in minutes],
            "id INT, at TIMESTAMP_NTZ",
        )
        return build_partial_sessions(events, ["id"], "at", 30)

    stored = merge_sessions(make_partial_sessions(0, 0, 60, 90.001), ["id"], 30)
    assert stored.count() == 3
    isolated_event_time = start + timedelta(minutes=90.001)
    merged = merge_sessions(stored.unionByName(make_partial_sessions(30)), ["id"], 30)
    assert_rows(
        merged,
        [
            (1, start, start + timedelta(hours=1), 4),
            (1, isolated_event_time, isolated_event_time, 1),
        ],
    )
