"""Final tables must be unaffected by out-of-order rows, multi-batch runs, or a crash between publish and checkpoint."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.sources.raw import read_source
from tallyloom.streaming import sql
from tallyloom.streaming.actors import ActorHistoryStream
from tallyloom.streaming.games import GameFactStream
from tallyloom.streaming.hosts import DailyMetricsStream, MonthArraysStream
from tallyloom.streaming.users import DateListStream, DeviceDaysStream, SessionStream
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.sources import (
    generate_edge_case_tables,
    write_source_parquet,
    write_sources,
)

EXPECTED = {
    DailyMetricsStream: sql.HOST_DAILY_METRICS,
    MonthArraysStream: sql.HOST_MONTH_ARRAYS,
    DeviceDaysStream: sql.USER_DEVICE_DAYS,
    DateListStream: sql.USER_DATE_LISTS,
    SessionStream: sql.USER_SESSIONS,
    ActorHistoryStream: sql.ACTOR_HISTORY,
    GameFactStream: sql.GAME_FACT,
}


@pytest.mark.parametrize("kind", EXPECTED)
def test_published_but_uncheckpointed_batch_is_applied_exactly_once(
    spark, warehouse, tmp_path, kind
):
    tables = generate_edge_case_tables(seed=11)
    sources = write_sources(tmp_path / "sources", **tables)
    landing_dir = tmp_path / "landing"
    for name in kind.inputs:
        for part in range(3):
            write_source_parquet(
                landing_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables[name][part::3],
            )
    static_inputs = (
        [read_source(spark, sources, "devices")]
        if kind in (DeviceDaysStream, DateListStream)
        else []
    )

    class FailingStream(kind):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise OSError("lost after publishing")

    with pytest.raises(StreamingQueryException, match="lost after publishing"):
        FailingStream(warehouse, *static_inputs).catch_up(
            str(landing_dir), files_per_batch=1
        )
    assert warehouse.version == 2

    job = kind(warehouse, *static_inputs)
    job.catch_up(str(landing_dir), files_per_batch=1)
    assert warehouse.version == 3
    assert_matches_sql(job.result().drop("row_num"), sources, EXPECTED[kind])


def test_game_detail_is_buffered_until_game_arrives_and_reflects_season_updates(
    warehouse, tmp_path
):
    job = GameFactStream(warehouse)
    detail_key = {"game_id": 1, "team_id": 2, "player_id": 3}
    batches = [
        ([{**detail_key, "pts": 8}], [], []),
        (
            [],
            [{"game_id": 1, "game_date_est": date(2022, 11, 1), "season": 2022}],
            [(2022, 8)],
        ),
        (
            [{**detail_key, "pts": 5}],
            [{"game_id": 1, "game_date_est": date(2021, 11, 1)}],
            [(None, 8)],
        ),
    ]
    for batch_id, (details, games, expected) in enumerate(batches):
        for name, rows in zip(job.inputs, (details, games)):
            write_source_parquet(
                tmp_path / "landing" / f"{name}.parquet" / f"{batch_id}.parquet",
                name,
                rows,
            )
        job.catch_up(str(tmp_path / "landing"))
        assert_rows(job.result().select("dim_season", "m_pts"), expected)
