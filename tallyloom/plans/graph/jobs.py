"""Jobs that maintain the warehouse's graph tables. Each vertex or edge type is an independently loaded partition."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from tallyloom.concurrency import map_concurrently
from tallyloom.operators.partitioning import prepare_for_skew_join
from tallyloom.plans.graph import model
from tallyloom.plans.graph.model import (
    COUNTED_GAMES,
    EDGES,
    PAIR_TOTALS,
    PLAYER_EDGE_TYPES,
    PLAYER_TEAM_TOTALS,
    VERTICES,
)
from tallyloom.plans.steps import Step, run_pending_steps
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import StagedLoad, Table, Warehouse


class GraphPart(NamedTuple):
    """Vertex or edge types that are loaded together, with their target table, source and transform."""

    table: Table
    types: tuple[str, ...]
    source: str
    derive: Callable[[DataFrame], DataFrame]

    def stage(self, warehouse: Warehouse, sources: str) -> list[StagedLoad]:
        return self.stage_from(
            warehouse, read_source(warehouse.spark, sources, self.source)
        )

    def stage_from(self, warehouse: Warehouse, df: DataFrame) -> list[StagedLoad]:
        """Stage this part from ``df``. For player-to-player edges, also stage the processed game IDs."""
        tasks = [lambda: warehouse.stage(self.table, self.derive(df), self.types)]
        if self.types == PLAYER_EDGE_TYPES:
            tasks.append(
                lambda: warehouse.stage(COUNTED_GAMES, df.select("game_id").distinct())
            )
        return map_concurrently(warehouse.spark, call, tasks)


def _all_player_edges(details: DataFrame) -> DataFrame:
    return model.player_edges(model.compute_pair_totals(details))


PARTS = {
    "player_edges": GraphPart(
        EDGES, PLAYER_EDGE_TYPES, "game_details", _all_player_edges
    ),
    "plays_in_edges": GraphPart(
        EDGES, ("plays_in",), "game_details", model.plays_in_edges
    ),
    "plays_on_edges": GraphPart(
        EDGES, ("plays_on",), "game_details", model.plays_on_edges
    ),
    "player_vertices": GraphPart(
        VERTICES, ("player",), "game_details", model.player_vertices
    ),
    "game_vertices": GraphPart(VERTICES, ("game",), "games", model.game_vertices),
    "team_vertices": GraphPart(VERTICES, ("team",), "teams", model.team_vertices),
}

# Player-to-team edges duplicate information in the player vertices, so builds exclude them by default.
CORE_PARTS = tuple(name for name in PARTS if name != "plays_on_edges")


def load_graph_part(warehouse: Warehouse, sources: str, part_name: str) -> DataFrame:
    """Overwrite one of the ``PARTS``, leaving other partitions unchanged, and return its stored rows."""
    loads = PARTS[part_name].stage(warehouse, sources)
    warehouse.publish(*loads)
    return loads[0].rows


def build_graph_steps(
    warehouse: Warehouse, sources: str, parts: Sequence[str] = CORE_PARTS
) -> dict[str, Step]:
    """Return one staging step per graph part."""
    return {name: partial(PARTS[name].stage, warehouse, sources) for name in parts}


def build_graph(
    spark: SparkSession,
    sources: str,
    output: str,
    run: str = "initial",
    parts: Sequence[str] = CORE_PARTS,
) -> DataFrame:
    """Entry point: load the graph into ``output`` and return the row count for each type.

    Reusing the name of an interrupted ``run`` resumes it; a new name triggers a full reload.
    """
    warehouse = Warehouse(spark, output)
    run_pending_steps(warehouse, run, build_graph_steps(warehouse, sources, parts))
    counts = (
        warehouse.read(PARTS[name].table, [element_type]).agg(
            lit("vertex" if PARTS[name].table is VERTICES else "edge").alias("element"),
            lit(element_type).alias("type"),
            count("*").alias("row_count"),
        )
        for name in parts
        for element_type in PARTS[name].types
    )
    return reduce(DataFrame.unionByName, counts)


def get_season_games(games: DataFrame, season: int) -> DataFrame:
    """Return the distinct IDs of games with at least one header in ``season``."""
    return games.filter(col("season") == season).select("game_id").distinct()


def load_edges_excluding_season(
    warehouse: Warehouse, details: DataFrame, games: DataFrame, season: int
) -> None:
    """Load player edges for all games outside ``season``, as the baseline for merging that season."""
    baseline_details = details.join(
        prepare_for_skew_join(get_season_games(games, season)), "game_id", "left_anti"
    )
    warehouse.publish(*PARTS["player_edges"].stage_from(warehouse, baseline_details))


def get_uncounted_details(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Return detail rows for games not yet counted in the stored player-to-player edges."""
    if not warehouse.holds(COUNTED_GAMES):
        raise LookupError(
            f"the table {COUNTED_GAMES.name} is not stored; load the player edges first"
        )
    return details.join(warehouse.read(COUNTED_GAMES), "game_id", "left_anti")


def get_unlinked_details(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Return detail rows for games with no stored ``plays_in`` edge, and thus not yet counted in player vertices."""
    linked_games = (
        warehouse.read(EDGES, ["plays_in"])
        .selectExpr("bigint(object_identifier) AS game_id")
        .distinct()
    )
    return details.join(prepare_for_skew_join(linked_games), "game_id", "left_anti")


def stage_new_edges(
    warehouse: Warehouse, details: DataFrame, unlinked_details: DataFrame, step: str
) -> list[StagedLoad]:
    """Stage an incremental update of every stored edge type with the games in ``details``.

    ``unlinked_details`` is the result of calling ``get_unlinked_details`` on ``details``.
    """
    uncounted_details = get_uncounted_details(warehouse, details)
    tasks = [
        lambda: _stage_edge_totals(
            warehouse,
            _all_player_edges(uncounted_details),
            PLAYER_EDGE_TYPES,
            PAIR_TOTALS,
            f"{step}-pairs",
        ),
        lambda: warehouse.stage(
            EDGES,
            model.plays_in_edges(unlinked_details),
            replaces=[],
            step=f"{step}-games",
        ),
        lambda: _stage_counted_games(warehouse, uncounted_details, step),
    ]
    if "plays_on" in warehouse.partitions(EDGES):
        team_edges = model.plays_on_edges(unlinked_details)
        tasks.append(
            lambda: _stage_edge_totals(
                warehouse, team_edges, ["plays_on"], PLAYER_TEAM_TOTALS, f"{step}-teams"
            )
        )
    return map_concurrently(warehouse.spark, call, tasks)


def merge_season(
    warehouse: Warehouse, details: DataFrame, games: DataFrame, season: int
) -> DataFrame:
    """Merge a season's games into the stored player edge totals, and return all player edges with their totals.

    ``action`` labels each edge as ``insert``, ``update`` or ``keep``. Processed game IDs are published with the
    totals, so the merge is idempotent and a game with headers in two seasons is counted only once. ``add_season``
    performs the same merge while also updating the rest of the graph.
    """
    season_details = details.join(
        prepare_for_skew_join(get_season_games(games, season)), "game_id", "left_semi"
    )
    new_details = get_uncounted_details(warehouse, season_details)
    new_totals = materialize(model.compute_pair_totals(new_details))
    staged_edges = _stage_edge_totals(
        warehouse, model.player_edges(new_totals), PLAYER_EDGE_TYPES, PAIR_TOTALS
    )
    warehouse.publish(staged_edges, _stage_counted_games(warehouse, new_details))

    join_keys = ["subject_id", "object_id", "edge_type"]
    totals = model.parse_pair_totals(staged_edges.rows).join(
        new_totals.selectExpr(*join_keys, "num_games AS new_games"), join_keys, "left"
    )
    action = when(isnull("new_games"), "keep").when(
        col("new_games") == col("num_games"), "insert"
    )
    identifiers = (
        col(f"{endpoint}_id").cast("string").alias(f"{endpoint}_identifier")
        for endpoint in ("subject", "object")
    )
    return totals.select(
        *identifiers,
        "edge_type",
        *PAIR_TOTALS,
        action.otherwise("update").alias("action"),
    )


def _stage_edge_totals(
    warehouse: Warehouse,
    new_edges: DataFrame,
    edge_types: Sequence[str],
    measures: Sequence[str],
    step: str = "",
) -> StagedLoad:
    return warehouse.stage(
        EDGES,
        model.merge_edge_totals(warehouse.read(EDGES, edge_types), new_edges, measures),
        edge_types,
        step=step,
    )


def _stage_counted_games(
    warehouse: Warehouse, new_details: DataFrame, step: str = ""
) -> StagedLoad:
    return warehouse.stage(
        COUNTED_GAMES, new_details.select("game_id").distinct(), replaces=[], step=step
    )
