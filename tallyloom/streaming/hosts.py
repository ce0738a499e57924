"""Maintain hit counts and exact unique visitor counts per host from a stream of web events."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, zip_with

from tallyloom.operators.month_arrays import days_in_month
from tallyloom.plans.hosts.model import HOST_ARRAYS, get_host_events
from tallyloom.sources.warehouse import StagedLoad, Table
from tallyloom.streaming.job import StreamJob

EXACT_ARRAYS = replace(HOST_ARRAYS, element_type="bigint")


class HostDayStream(StreamJob):
    """Base class for jobs that add each batch's hits and new visitors to the totals per host and day.

    Visitors are deduplicated against a separate table of daily visitors, to which each batch appends the new ones.
    Events are pre-aggregated before the shuffle, which limits skew from crawlers.
    """

    inputs = ("web_events",)

    @abstractmethod
    def stage_gains(self, deltas_df: DataFrame) -> StagedLoad:
        """Stage the table, incremented by the ``daily_hits`` and ``daily_unique_visitors`` in ``deltas_df``."""

    def stage(self, batch_df: DataFrame) -> list[StagedLoad]:
        columns = "date DATE, host STRING, user_id BIGINT"
        visitors_table = Table(
            f"{self.table.name}_visitors", columns, partition="date", gather=True
        )
        key_cols = visitors_table.schema.names
        visits_df = self.settle(get_host_events(batch_df).groupBy(*key_cols).count())
        existing_df = self.warehouse.read(
            visitors_table, self.warehouse.touched_partitions(visitors_table, visits_df)
        )
        unseen_df = visits_df.dropna().join(
            existing_df.join(visits_df, key_cols, "left_semi"), key_cols, "left_anti"
        )
        visitors_load = self.warehouse.stage(visitors_table, unseen_df, replaces=[])
        by_host_day = visits_df.unionByName(
            visitors_load.rows, allowMissingColumns=True
        ).groupBy("date", "host")
        delta_aggs = F.sum("count").alias("daily_hits"), count_if(
            isnull("count")
        ).alias("daily_unique_visitors")
        return [
            visitors_load,
            self.stage_gains(self.settle(by_host_day.agg(*delta_aggs))),
        ]


class DailyMetricsStream(HostDayStream):
    """Maintains hits and unique visitors per host and day. Each batch rewrites the affected date partitions."""

    table = Table(
        "live_host_daily_metrics",
        "date DATE, host STRING, daily_hits BIGINT, daily_unique_visitors BIGINT",
        key=("date", "host"),
        partition="date",
        gather=True,
    )

    def stage_gains(self, deltas_df: DataFrame) -> StagedLoad:
        def merge_deltas(existing_df: DataFrame) -> DataFrame:
            totals = (
                F.sum(measure).alias(measure) for measure in HOST_ARRAYS.arrays.values()
            )
            return (
                existing_df.unionByName(deltas_df).groupBy("date", "host").agg(*totals)
            )

        return self.warehouse.stage_merge(self.table, deltas_df, merge_deltas)


class MonthArraysStream(HostDayStream):
    """Maintains full-month metric arrays per host. Each batch rewrites the affected month partitions.

    Elements are stored as integers because FLOAT sums lose precision above 2^24.
    """

    table = Table(
        "live_host_activity_reduced",
        "month DATE, host STRING, hit_array ARRAY<BIGINT>, unique_visitors ARRAY<BIGINT>",
        key=("month", "host"),
        partition="month",
    )

    def stage_gains(self, deltas_df: DataFrame) -> StagedLoad:
        delta_arrays_df = EXACT_ARRAYS.build(deltas_df, days_in_month())

        def sum_arrays(col_name: str) -> Column:
            old, new = f"old.{col_name}", f"new.{col_name}"
            return coalesce(
                zip_with(old, new, lambda left, right: left + right), old, new
            ).alias(col_name)

        def merge_deltas(existing_df: DataFrame) -> DataFrame:
            joined_df = existing_df.alias("old").join(
                delta_arrays_df.alias("new"), list(self.table.key), "full"
            )
            return joined_df.select(
                *self.table.key, *map(sum_arrays, EXACT_ARRAYS.arrays)
            )

        return self.warehouse.stage_merge(self.table, delta_arrays_df, merge_deltas)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumns(
                {name: col(name).cast("array<float>") for name in HOST_ARRAYS.arrays}
            )
        )
