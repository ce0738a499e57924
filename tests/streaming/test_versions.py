"""Micro-batch writes must scale with the changed rows rather than the history size, and must preserve existing data."""

from datetime import date, datetime

import pytest

from tallyloom.plans.games import sql as games_sql
from tallyloom.plans.games.jobs import load_fact
from tallyloom.plans.games.model import GAME_FACT
from tallyloom.sources.raw import read_sources
from tallyloom.streaming.actors import ActorHistoryStream
from tallyloom.streaming.games import GameFactStream
from tallyloom.streaming.users import DateListStream, SessionStream
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.sources import (
    generate_edge_case_tables,
    write_source_parquet,
    write_sources,
)


def land_and_process(job, landing_dir, tables):
    for name in job.inputs:
        write_source_parquet(
            landing_dir / f"{name}.parquet" / f"{job.warehouse.version}.parquet",
            name,
            tables.get(name, []),
        )
    job.catch_up(str(landing_dir))


def make_source_rows(entity_ids, day):
    """Return one row per entity for each streaming source."""
    event_time = datetime(2023, 1, day)
    return {
        "web_events": [
            {
                "user_id": n,
                "device_id": 1,
                "host": "a.example",
                "event_time": event_time,
            }
            for n in entity_ids
        ],
        "actor_films": [
            {"actorid": str(n), "filmid": "f", "film_year": 2000 + day}
            for n in entity_ids
        ],
        "games": [
            {"game_id": n, "game_date_est": event_time.date(), "season": 2022}
            for n in entity_ids
        ],
        "game_details": [
            {"game_id": n, "team_id": 1, "player_id": day} for n in entity_ids
        ],
    }


@pytest.mark.parametrize(
    "kind", [DateListStream, SessionStream, ActorHistoryStream, GameFactStream]
)
def test_rows_written_per_batch_are_independent_of_history_size(
    spark, warehouse, tmp_path, kind
):
    devices = spark.sql("SELECT 1L AS device_id, 'Lynx' AS browser_type")
    job = kind(warehouse, devices) if kind is DateListStream else kind(warehouse)
    rows_written = []
    for entity_ids in range(50), range(50, 500):
        land_and_process(job, tmp_path, make_source_rows(entity_ids, day=9))
        files_before = set(warehouse.read(job.table).inputFiles())
        land_and_process(job, tmp_path, make_source_rows(entity_ids[:20], day=2))
        rows_written.append(
            spark.read.parquet(
                *set(warehouse.read(job.table).inputFiles()) - files_before
            ).count()
        )
    assert rows_written[0] == rows_written[1] <= 4 * 20


def test_compaction_removes_old_versions(warehouse, tmp_path):
    job = SessionStream(warehouse, compact_after=3)
    event_times = [datetime(2023, 1, 1, 0, minute) for minute in (0, 50, 25)]
    for event_time in event_times:
        land_and_process(
            job,
            tmp_path,
            {
                "web_events": [
                    {"user_id": 1, "host": "a.example", "event_time": event_time}
                ]
            },
        )
    assert warehouse.read(job.table).count() == 1
    assert_rows(job.result(), [(1, "a.example", event_times[0], event_times[1], 3)])


def test_seeded_game_stream_resumes_from_batch_load(
    spark, warehouse, odd_sources, tmp_path
):
    tables = generate_edge_case_tables(seed=7)
    job = GameFactStream(warehouse)
    batch_sources = read_sources(spark, odd_sources, *job.inputs)
    game_id = load_fact(warehouse, *batch_sources).first().game_id
    new_rows = {
        "games": [
            {"game_id": game_id, "game_date_est": date(2000, 1, 1), "season": 1999}
        ],
        "game_details": [{"game_id": game_id, "team_id": 1, "player_id": 12345}],
    }
    with pytest.raises(ValueError, match="seed the stream"):
        job.catch_up(str(tmp_path / "landing"))
    job.seed(*batch_sources)
    land_and_process(job, tmp_path / "landing", new_rows)
    combined_sources = write_sources(
        tmp_path / "all",
        **{name: tables[name] + rows for name, rows in new_rows.items()},
    )
    assert_matches_sql(job.result(), combined_sources, games_sql.FACT)
    assert_matches_sql(warehouse.read(GAME_FACT), odd_sources, games_sql.FACT)
