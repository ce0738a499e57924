"""Maintain daily user activity, date lists and sessions from a stream of web events.

Each job's output table is its only state. Batches are pre-aggregated per user before any join or window.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
    to_date,
)

from tallyloom.functions.streaks import streak_summary
from tallyloom.operators.sessions import merge_sessions, build_partial_sessions
from tallyloom.plans.users.jobs import stage_new_days
from tallyloom.plans.users.model import (
    BROWSER_LISTS,
    USER_BROWSER_KEY,
    USER_DEVICE_DAYS,
    get_browser_activity,
    build_device_days,
)
from tallyloom.sources.warehouse import StagedLoad, Table
from tallyloom.streaming.job import DEFAULT_BUCKETS, StreamJob
from tallyloom.streaming.versions import VersionedJob

SESSION_KEY = ("user_id", "host")


@dataclass
class DeviceDaysStream(StreamJob):
    """Appends deduplicated (user, browser, day) rows to ``user_device_days``, reading only the affected days."""

    devices: DataFrame

    inputs = ("web_events",)
    table = USER_DEVICE_DAYS

    def stage(self, batch_df: DataFrame) -> list[StagedLoad]:
        return [
            stage_new_days(
                self.warehouse, self.settle(build_device_days(batch_df, self.devices))
            )
        ]


@dataclass
class DateListStream(VersionedJob):
    """Maintains the active dates and current streak per user and browser.

    Each batch reads only the hash ``buckets`` containing its keys and writes only the lists that gain a date.
    """

    devices: DataFrame
    buckets: int = DEFAULT_BUCKETS

    inputs = ("web_events",)
    entity = USER_BROWSER_KEY

    @property
    def table(self) -> Table:
        columns = """user_id STRING, browser_type STRING, device_activity_datelist ARRAY<DATE>, last_active DATE,
        current_streak INT, version BIGINT"""
        return Table(
            "live_user_device_datelist",
            columns,
            USER_BROWSER_KEY,
            partition="user_id",
            buckets=self.buckets,
            gather=True,
        )

    def stage(self, batch_df: DataFrame) -> list[StagedLoad]:
        dates_col = BROWSER_LISTS.column
        incoming_df = self.settle(
            BROWSER_LISTS.collect(get_browser_activity(batch_df, self.devices))
        )
        existing_df = self.current_of(incoming_df).select(
            *USER_BROWSER_KEY, col(dates_col).alias("known")
        )
        updated_df = (
            incoming_df.join(existing_df, list(USER_BROWSER_KEY), "left")
            .withColumn(
                dates_col,
                coalesce(sort_array(array_union(dates_col, "known")), dates_col),
            )
            .filter(~col(dates_col).eqNullSafe(col("known")))
            .withColumn("last_active", array_max(dates_col))
            .withColumn("current_streak", streak_summary(col(dates_col)).current_streak)
        )
        return [self.stage_version(updated_df)]


@dataclass
class SessionStream(VersionedJob):
    """Sessionizes events per user and host. A session ends after more than ``gap_minutes`` of inactivity.

    Sessions are keyed by user, host and end time, and partitioned by end date. Each batch merges only the sessions
    within the inactivity gap of its new events for the same user and host, and writes only those that change. When
    an extension or merge supersedes a session's key, a tombstone version with zero hits is written for it.
    """

    gap_minutes: int = 30

    inputs = ("web_events",)
    entity = (*SESSION_KEY, "session_end")
    table = Table(
        "live_user_sessions",
        """user_id BIGINT, host STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, hits BIGINT,
        end_day DATE, version BIGINT""",
        key=entity,
        partition="end_day",
        gather=True,
    )

    def current(self, df: DataFrame) -> DataFrame:
        return super().current(df).filter("hits > 0")

    def stage(self, batch_df: DataFrame) -> list[StagedLoad]:
        valid_df = batch_df.dropna(subset=[*SESSION_KEY, "event_time"])
        gap = lit(timedelta(minutes=self.gap_minutes))
        partial_df = self.settle(
            build_partial_sessions(
                valid_df, SESSION_KEY, "event_time", self.gap_minutes
            )
        )
        since = (F.min("session_start") - gap).alias("since")
        until = (F.max("session_end") + gap).alias("until")
        (first_day,) = partial_df.agg(since.cast("date").cast("string")).first()
        if first_day is None:
            return []
        days = [
            day for day in self.warehouse.partitions(self.table) if day >= first_day
        ]
        bounds_df = partial_df.groupBy(*SESSION_KEY).agg(since, until)
        existing_df = (
            self.warehouse.read(self.table, days)
            .join(bounds_df, list(SESSION_KEY))
            .filter("session_end >= since")
        )
        candidates_df = self.settle(
            self.current(existing_df)
            .filter("session_start <= until")
            .select(partial_df.columns)
        )
        merged_df = merge_sessions(
            candidates_df.unionByName(partial_df), SESSION_KEY, self.gap_minutes
        )
        changes_df = (
            merged_df.unionByName(
                candidates_df.withColumnRenamed("hits", "old_hits"),
                allowMissingColumns=True,
            )
            .groupBy(*self.entity)
            .agg(
                F.min("session_start").alias("session_start"),
                *(F.sum(c).alias(c) for c in ("hits", "old_hits"))
            )
            .filter("hits IS DISTINCT FROM old_hits")
        )
        return [
            self.stage_version(
                changes_df.fillna({"hits": 0}).withColumn(
                    "end_day", to_date("session_end")
                )
            )
        ]

    def result(self) -> DataFrame:
        return super().result().drop("end_day")
