import pytest
from pyspark.sql import functions as F

from tallyloom.plans.actors import jobs, queries, sql
from tallyloom.plans.actors.model import ACTOR_HISTORY, ACTORS
from tallyloom.sources.raw import read_source
from tests.support.compare import assert_matches_sql, assert_rows

EXPECTED = {
    queries.cumulative_backfill: sql.CUMULATIVE_BACKFILL,
    queries.cumulative_increment: sql.CUMULATIVE_INCREMENT,
    queries.history_backfill: sql.HISTORY_BACKFILL,
    queries.collapsed_history_backfill: sql.COLLAPSED_HISTORY_BACKFILL,
    queries.history_increment: sql.HISTORY_INCREMENT,
    queries.late_restatement: sql.LATE_RESTATEMENT,
    queries.yearly_refresh: sql.YEARLY_REFRESH,
    queries.yearly_quality: sql.YEARLY_QUALITY,
    queries.roster: sql.ROSTER,
    queries.history_lookup: sql.HISTORY_LOOKUP,
    queries.class_transitions: sql.CLASS_TRANSITIONS,
    queries.cast_standing: sql.CAST_STANDING,
    queries.overlap_audit: sql.OVERLAP_AUDIT,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


@pytest.fixture
def films(spark, odd_sources):
    return read_source(spark, odd_sources, "actor_films")


def test_incremental_load_is_idempotent_and_needs_only_stored_tables_and_new_credits(
    warehouse, films, odd_sources
):
    backfill_loader = jobs.history_loader(warehouse, films)
    for loader in (backfill_loader.source, backfill_loader.source, backfill_loader):
        loader.backfill(2021)
    incremental_loader = jobs.history_loader(
        warehouse, films.filter("film_year = 2022")
    )
    for _ in range(2):
        incremental_loader.source.advance(2022)
        incremental_loader.advance(2022)
        assert_matches_sql(warehouse.read(ACTORS), odd_sources, sql.CUMULATIVE_BACKFILL)
        assert_matches_sql(
            warehouse.read(ACTOR_HISTORY), odd_sources, sql.HISTORY_INCREMENT
        )


def test_incremental_load_requires_previous_year(warehouse, films):
    history_loader = jobs.history_loader(warehouse, films)
    with pytest.raises(ValueError, match="not been loaded"):
        history_loader.advance(2020)
    history_loader.source.seed(2019)
    history_loader.backfill(2019)
    for loader in (history_loader.source, history_loader):
        for year in (2018, 2019, 2021):
            with pytest.raises(ValueError, match="not stored as of"):
                loader.advance(year)


def test_interrupted_refresh_is_atomic_per_year_and_resumes_without_rewriting(
    spark, warehouse, odd_sources
):
    job_args = (spark, odd_sources, warehouse.folder.path, 2022, 2020)
    jobs.refresh_actors(*job_args, stop_after=(ACTORS.name, 2022))
    for table in (ACTORS, ACTOR_HISTORY):
        assert_rows(warehouse.read(table).agg(F.max("current_year")), [(2021,)])
    entries_before_resume = warehouse.folder.children(ACTORS.name)

    jobs.refresh_actors(*job_args)
    assert warehouse.folder.children(ACTORS.name) == entries_before_resume
    assert_matches_sql(warehouse.read(ACTORS), odd_sources, sql.CUMULATIVE_BACKFILL)

    version = warehouse.version
    jobs.refresh_actors(*job_args)
    assert warehouse.version == version


def test_restatement_matches_full_backfill_and_is_idempotent(
    warehouse, films, odd_sources
):
    is_late = F.year("loaded_at") >= 2022
    jobs.history_loader(warehouse, films.filter(~is_late)).backfill(2021)
    jobs.actors_loader(warehouse, films.filter(~is_late)).backfill(2022)
    changes = jobs.restate_history(warehouse, films, films.filter(is_late))
    assert_rows(
        changes.select("action").distinct(), [("insert",), ("update",), ("delete",)]
    )
    assert_rows(jobs.restate_history(warehouse, films, films.filter(is_late)), [])
    assert_matches_sql(warehouse.read(ACTOR_HISTORY), odd_sources, sql.HISTORY_BACKFILL)
    assert_matches_sql(warehouse.read(ACTORS), odd_sources, sql.CUMULATIVE_BACKFILL)


def test_roster_is_sorted_by_code_point_with_nulls_last(spark, odd_sources):
    names = [row.actor for row in queries.roster(spark, odd_sources).collect()]
    assert None in names
    assert names == sorted(names, key=lambda name: (name is None, name or ""))


@pytest.mark.parametrize("name", ["", "Ana ", "nobody"])
def test_history_lookup_handles_edge_case_names(spark, odd_sources, name):
    result = queries.history_lookup(spark, odd_sources, name)
    assert_matches_sql(
        result,
        odd_sources,
        f"FROM ({sql.COLLAPSED_HISTORY_BACKFILL}) WHERE actor = '{name}'",
    )
    start_dates = [row.start_date for row in result.collect()]
    assert start_dates == sorted(start_dates)
