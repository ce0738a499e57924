"""Maintain the SCD Type 2 actor history from a stream of film credits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, explode, sequence

from tallyloom.functions.bands import QUALITY_CLASSES
from tallyloom.operators.cumulative import CumulativeSpec
from tallyloom.plans.actors.model import UNLABELLED_HISTORY_SPEC, quality_class
from tallyloom.plans.periods import FIRST_YEAR, LAST_YEAR
from tallyloom.sources.warehouse import StagedLoad, Table
from tallyloom.streaming.job import DEFAULT_BUCKETS
from tallyloom.streaming.versions import VersionedJob

CLASS_BY_YEAR = CumulativeSpec(("actorid",), "film_year", carried=("quality_class",))


@dataclass
class ActorHistoryStream(VersionedJob):
    """Maintains each actor's quality class and activity ranges, splitting or merging them when a past year changes.

    The streaming state is a running average rating per actor and year. The classes of an actor's other active years
    are reconstructed from the stored ranges, so credits never need to be reprocessed.
    """

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    buckets: int = DEFAULT_BUCKETS

    inputs = ("actor_films",)
    entity = ("actorid",)
    keeps_state = True

    @property
    def table(self) -> Table:
        return Table(
            "live_actors_history",
            "actorid STRING, quality_class STRING, is_active BOOLEAN, start_date INT, end_date INT, version BIGINT",
            key=("actorid", "start_date"),
            domains={"quality_class": QUALITY_CLASSES},
            partition="actorid",
            buckets=self.buckets,
            gather=True,
        )

    def transform(self, films_df: DataFrame) -> DataFrame:
        in_range_df = films_df.filter(
            col("film_year").between(self.first_year, self.last_year)
        )
        return in_range_df.groupBy("actorid", "film_year").agg(
            quality_class(avg("rating")).alias("new_class")
        )

    def stage(self, batch_df: DataFrame) -> list[StagedLoad]:
        changes_df = self.settle(batch_df)
        actor_years_df = (
            self.current_of(changes_df)
            .filter("is_active")
            .select(
                "actorid",
                explode(sequence("start_date", "end_date")).alias("film_year"),
                "quality_class",
            )
            .unionByName(changes_df, allowMissingColumns=True)
            .repartition("actorid")
            .groupBy("actorid", "film_year")
            .agg(
                coalesce(F.max("new_class"), F.max("quality_class")).alias(
                    "quality_class"
                )
            )
        )
        spans_df = CLASS_BY_YEAR.spans(
            actor_years_df, self.last_year, "start_date", "end_date"
        )
        return [self.stage_version(UNLABELLED_HISTORY_SPEC.backfill(spans_df))]
