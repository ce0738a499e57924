"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tallyloom.operators.quality import find_key_violations
from tallyloom.plans.actors import jobs as actor_jobs
from tallyloom.plans.actors import model as actors
from tallyloom.plans.actors import queries as actor_queries
from tallyloom.plans.games import model as games
from tallyloom.plans.games import queries as game_queries
from tallyloom.plans.graph import model as graph
from tallyloom.plans.hosts import jobs as host_jobs
from tallyloom.plans.hosts.model import (
    HOST_ACTIVITY_REDUCED,
    HOST_ARRAYS,
    daily_metrics,
)
from tallyloom.plans.users import jobs as user_jobs
from tallyloom.plans.users import queries as user_queries
from tallyloom.sources.raw import read_source, read_sources
from tests.support.compare import assert_rows
from tests.support.sources import write_sources

RUN_DATE = date(2023, 1, 31)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_yearly_incremental_load_pushes_down_year_filter(
    spark, warehouse, odd_sources, plan_of
):
    loader = actor_jobs.actors_loader(
        warehouse, read_source(spark, odd_sources, "actor_films")
    )
    incremental_df = loader.shape.advance(
        warehouse.read(loader.table), loader.activity, 2022
    )
    assert "EqualTo(film_year,2022)" in plan_of(incremental_df)


def test_daily_incremental_loads_push_down_date_filter(
    spark, warehouse, odd_sources, plan_of
):
    events_df, devices_df = read_sources(spark, odd_sources, "web_events", "devices")
    for loader in (
        host_jobs.lists_loader(warehouse, events_df),
        user_jobs.build_lists_loader(warehouse, events_df, devices_df),
        user_jobs.build_bitmask_loader(warehouse, events_df),
    ):
        plan = plan_of(
            loader.shape.advance(
                warehouse.read(loader.table), loader.activity, RUN_DATE
            )
        )
        assert "GreaterThanOrEqual(event_time,2023-01-31T00:00)" in plan
        assert "LessThan(event_time,2023-02-01T00:00)" in plan
        assert "url#" not in plan


def test_filter_on_stored_table_prunes_partitions(
    spark, warehouse, odd_sources, plan_of
):
    stored_df = host_jobs.lists_loader(
        warehouse, read_source(spark, odd_sources, "web_events")
    ).backfill(RUN_DATE)
    assert re.search(
        r"PartitionFilters: .*= 2023-01-31",
        plan_of(stored_df.filter(stored_df.date == RUN_DATE)),
    )


def test_history_backfill_collects_no_films_and_shuffles_only_twice(
    spark, odd_sources, plan_of
):
    plan = plan_of(
        actors.HISTORY_SPEC.backfill(
            actors.career_spans(read_source(spark, odd_sources, "actor_films"), 2021)
        )
    )
    assert "collect_list" not in plan and "filmid" not in plan
    assert get_plan_operators(plan).count("Exchange") == 2


def test_films_are_counted_before_snapshots_join_history_ranges(
    spark, tmp_path, plan_of
):
    # Synthetic data: a duplicate credit with null names and rating, and one with a null year.
    credit = {"actorid": "", "filmid": "f", "loaded_at": datetime(2000, 1, 1)}
    sources = write_sources(
        tmp_path,
        actor_films=[credit | {"film_year": year} for year in (1970, 1970, None)],
    )
    result_df = actor_queries.yearly_refresh(spark, sources, target_year=1971, years=0)
    plan = plan_of(result_df)
    assert plan.rindex("films#") < plan.index("Join type")
    assert_rows(result_df, [("", 1971, 2, "bad", False, 1971, 1971)])


def test_events_are_aggregated_before_device_join(spark, odd_sources, plan_of):
    operators = get_plan_operators(
        plan_of(user_queries.activity_bits(spark, odd_sources))
    )
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert "Generate" not in operators


def test_duplicate_game_details_are_dropped_before_shuffle(spark, odd_sources, plan_of):
    operators = get_plan_operators(
        plan_of(game_queries.fact_with_teams(spark, odd_sources))
    )
    details_op, headers_op, deduped_headers_op = (
        prev_op for prev_op, op in zip(operators, operators[1:]) if op == "Exchange"
    )
    assert (details_op, headers_op, deduped_headers_op) == (
        "WindowGroupLimit",
        "WindowGroupLimit",
        "Project",
    )


def test_unique_game_details_bypass_shuffle(spark, odd_sources, plan_of):
    details_df, headers_df = read_sources(spark, odd_sources, "game_details", "games")
    for df in (
        games.game_fact(details_df, headers_df),
        graph.plays_in_edges(details_df),
    ):
        plan = plan_of(df)
        assert "Union" in get_plan_operators(plan)
        assert plan.index("bit_get") < plan.index("hashpartitioning(game_id")


def test_find_key_violations_groups_only_candidate_rows(spark, odd_sources, plan_of):
    plan = plan_of(
        find_key_violations(
            read_source(spark, odd_sources, "game_details"), games.LINE_KEY
        )
    )
    before_grouping = re.split(r"^\(\d+\) HashAggregate", plan, flags=re.MULTILINE)[0]
    assert re.search(r"Condition : .*bit_get", before_grouping)
    assert "Exchange" not in get_plan_operators(before_grouping)


def test_pair_totals_avoid_join_for_typical_games(spark, sample_sources, plan_of):
    plan = plan_of(
        graph.compute_pair_totals(read_source(spark, sample_sources, "game_details"))
    )
    assert get_plan_operators(plan).count("Exchange") == 2
    assert "Join" not in plan and "comment_text" not in plan


def test_skewed_game_uses_skew_join_when_headers_cannot_be_broadcast(
    spark, sample_sources, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    headers_df = read_source(session, sample_sources, "games")
    skewed_game_id = when(col("id") > 100, headers_df.first().game_id).otherwise(
        col("id")
    )
    joined_df = games.join_headers(
        session.range(20_000).withColumn("game_id", skewed_game_id), headers_df
    )
    joined_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_first_day_of_month_avoids_nested_loop_join(
    spark, warehouse, odd_sources, plan_of
):
    daily_df = daily_metrics(read_source(spark, odd_sources, "web_events"))
    assert "NestedLoop" not in plan_of(
        HOST_ARRAYS.patch(warehouse.read(HOST_ACTIVITY_REDUCED), daily_df, lit(1))
    )


def test_snapshots_are_exploded_after_last_shuffle(spark, odd_sources, plan_of):
    plan = plan_of(
        actors.CAREER_SPEC.snapshots(
            actors.active_years(read_source(spark, odd_sources, "actor_films")), 2022
        )
    )
    after_last_shuffle = " ".join(get_plan_operators(plan)).rpartition("Exchange")[2]
    assert after_last_shuffle.count("Generate") == 2
    assert "hashpartitioning(_band" in plan


def test_later_years_are_pruned_from_each_band_before_shuffle(
    spark, odd_sources, plan_of
):
    plan = plan_of(
        actors.CAREER_SPEC.snapshots(
            actors.active_years(read_source(spark, odd_sources, "actor_films")), 2022
        )
    )
    before_shuffle = plan.partition("hashpartitioning(_band")[0]
    assert "slice(films" in before_shuffle and "filter(_states" in before_shuffle


def test_recompute_pushes_down_dates_and_filters_hosts_before_aggregation(
    spark, odd_sources, plan_of
):
    target_keys_df = spark.createDataFrame(
        [(RUN_DATE, "a.example")], "date DATE, host STRING"
    )
    plan = plan_of(
        host_jobs.recompute_daily_metrics(
            read_source(spark, odd_sources, "web_events"), target_keys_df
        )
    )
    assert (
        "GreaterThanOrEqual(event_time,2023-01-31T00:00)" in plan
        and "LessThan(event_time,2023-02-01T00:00)" in plan
    )
    assert plan.index("Join type: LeftSemi") < plan.index("partial_count(1)")
