"""Predefined graph and fact reports computed from warehouse tables."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyloom.concurrency import map_concurrently
from tallyloom.plans.games.model import GAME_FACT
from tallyloom.plans.games.reports import with_teams
from tallyloom.plans.graph import reports as graph_reports
from tallyloom.plans.graph.model import EDGES, VERTICES
from tallyloom.sources.raw import read_source
from tallyloom.sources.warehouse import Table, Warehouse


class Report(NamedTuple):
    """A report definition. ``answer`` computes the report from ``inputs``: warehouse tables or raw source names.

    Control totals are the row count and the sum of ``points``, grouped by ``item``. Both fields are SQL expressions.
    """

    answer: Callable[..., DataFrame]
    inputs: tuple[Table | str, ...]
    item: str
    points: str
    rows: str = "1"


REPORTS = {
    "vertex_types": Report(
        graph_reports.vertex_type_counts, (VERTICES,), "type", "NULL", rows="vertices"
    ),
    "player_pairs": Report(
        graph_reports.player_pairs,
        (VERTICES, EDGES),
        "subject_identifier",
        "subject_points",
    ),
    "max_points": Report(
        graph_reports.max_points, (VERTICES, EDGES), "player_name", "max_points"
    ),
    "fact_with_teams": Report(with_teams, (GAME_FACT, "teams"), "team_id", "m_pts"),
}


def write_reports(
    spark: SparkSession,
    warehouse: str,
    names: Sequence[str],
    output: str,
    sources: str | None = None,
) -> DataFrame:
    """Entry point: write each of the named ``REPORTS`` to a new folder ``<output>/<name>``, and return control totals.

    The totals are computed from the written files. ``sources`` is only required for ``teams``. The warehouse is not
    modified. If a table is missing, an error naming it is raised before anything is written.
    """
    source_warehouse = Warehouse(spark, warehouse)

    def read_input(table: Table | str) -> DataFrame:
        if isinstance(table, str):
            if not sources:
                raise ValueError(f"a folder of sources is needed for the table {table}")
            return read_source(spark, sources, table)
        if not source_warehouse.holds(table):
            raise LookupError(f"the table {table.name} is not stored in {warehouse}")
        return source_warehouse.read(table)

    report_dfs = {
        name: REPORTS[name].answer(*map(read_input, REPORTS[name].inputs))
        for name in names
    }

    def write_report(name: str) -> DataFrame:
        report_dfs[name].write.parquet(f"{output}/{name}")
        return _compute_control_totals(
            name, spark.read.schema(report_dfs[name].schema).parquet(f"{output}/{name}")
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, write_report, report_dfs)
    )


def _compute_control_totals(name: str, report_df: DataFrame) -> DataFrame:
    report = REPORTS[name]
    totals = report_df.groupBy(expr(report.item).cast("string").alias("item")).agg(
        F.sum(expr(report.rows)).alias("row_count"),
        F.sum(expr(report.points).cast("bigint")).alias("points"),
    )
    return totals.select(lit(name).alias("report"), "*")
