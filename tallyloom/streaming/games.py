"""Maintain the game fact table from streams of game details and game headers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyloom.concurrency import map_concurrently
from tallyloom.plans.games.model import GAME_FACT, game_fact
from tallyloom.sources.raw import SCHEMAS
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import StagedLoad, Table
from tallyloom.streaming.versions import VersionedJob

# This many consecutive game ids share a partition, so a batch of recent games scans only a few partitions.
GAMES_PER_RANGE = 4096


def _game_id_range() -> Column:
    return expr(f"game_id DIV {GAMES_PER_RANGE}")


@dataclass
class GameFactStream(VersionedJob):
    """Maintains ``live_fact_game_details`` from details, headers and corrections that arrive in any order.

    Each input is appended to its own table, so a detail row is buffered indefinitely until its header arrives.
    A batch recomputes and writes only the affected games. All three tables are partitioned by game id range into at
    most ``buckets`` folders. The batch-loaded fact table is never modified; ``seed`` bootstraps from its sources.
    """

    buckets: int = 1024

    inputs = ("game_details", "games")
    entity = ("game_id",)

    @property
    def table(self) -> Table:
        return self._by_range(
            f"live_{GAME_FACT.name}",
            f"{GAME_FACT.columns}, version BIGINT",
            GAME_FACT.key,
        )

    def seed(self, details_df: DataFrame, games_df: DataFrame) -> None:
        """Load the details and headers that predate the stream. Rerunning this does not change the result."""
        with scratch_scope():
            self.warehouse.publish(*self.stage(self.transform(details_df, games_df)))

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        if self.warehouse.holds(GAME_FACT) and not self.warehouse.holds(self.table):
            raise ValueError(
                f"seed the stream with the sources of {GAME_FACT.name}, or it would lack those games"
            )
        return super().start(landing_dir, interval, files_per_batch)

    def transform(self, *streams: DataFrame) -> DataFrame:
        details_df, games_df = (
            stream.withColumn("source", lit(name))
            for stream, name in zip(streams, self.inputs)
        )
        combined_df = details_df.unionByName(games_df, allowMissingColumns=True)
        return combined_df.withColumn("id_range", _game_id_range())

    def stage(self, batch_df: DataFrame) -> list[StagedLoad]:
        def stage_append(source: str) -> StagedLoad:
            raw_table = self._by_range(f"arrived_{source}", SCHEMAS[source])
            return self.warehouse.stage(
                raw_table, batch_df.filter(col("source") == source), replaces=[]
            )

        details_load, games_load = map_concurrently(
            self.warehouse.spark, stage_append, self.inputs
        )
        buckets = {*details_load.partitions, *games_load.partitions}
        game_ids_df = materialize(
            details_load.rows.select("game_id")
            .union(games_load.rows.select("game_id"))
            .distinct()
        )
        details_df, games_df = (
            self.warehouse.read(load.table, buckets)
            .union(load.rows)
            .join(game_ids_df, "game_id", "left_semi")
            for load in (details_load, games_load)
        )
        fact_df = game_fact(details_df, games_df).withColumn(
            "id_range", _game_id_range()
        )
        return [details_load, games_load, self.stage_version(fact_df)]

    def result(self) -> DataFrame:
        return super().result().drop("id_range")

    def _by_range(self, name: str, columns: str, key: tuple[str, ...] = ()) -> Table:
        return Table(
            name,
            f"{columns}, id_range BIGINT",
            key,
            partition="id_range",
            buckets=self.buckets,
            gather=True,
        )
