"""Incrementally load a season into the game fact table and property graph without reprocessing older games."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tallyloom.concurrency import map_concurrently
from tallyloom.operators.dedupe import upsert_by_key
from tallyloom.plans.games.jobs import update_fact_findings
from tallyloom.plans.games.model import FACT_FINDINGS, GAME_FACT, game_fact
from tallyloom.plans.graph import jobs as graph_jobs
from tallyloom.plans.graph import model
from tallyloom.plans.graph.model import EDGES, PLAYER_EDGE_TYPES, VERTICES
from tallyloom.sources.raw import read_sources
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import StagedLoad, Warehouse


def load_games(
    warehouse: Warehouse, details: DataFrame, games: DataFrame, teams: DataFrame
) -> None:
    """Rebuild the fact and graph tables from the given sources and publish them atomically."""
    inputs = {"game_details": details, "games": games, "teams": teams}

    def stage(name: str) -> list[StagedLoad]:
        if name == GAME_FACT.name:
            return [warehouse.stage(GAME_FACT, game_fact(details, games))]
        part = graph_jobs.PARTS[name]
        return part.stage_from(warehouse, inputs[part.source])

    staged = map_concurrently(
        warehouse.spark, stage, [GAME_FACT.name, *graph_jobs.CORE_PARTS]
    )
    warehouse.publish(*(load for loads in staged for load in loads))


def add_season(
    spark: SparkSession,
    sources: str,
    output: str,
    season: int,
    stop_after: str | None = None,
) -> None:
    """Entry point: load games with any header row in ``season`` into the fact and graph tables in ``output``.

    All tables are published atomically, and games already loaded are not added again. After an interruption, the next
    run resumes from the completed writes. Set ``stop_after`` to a table name to exit right after that table is staged,
    simulating an interruption. The fact findings table is also updated if it exists.
    """
    warehouse = Warehouse(spark, output)
    step = f"season-{season}"
    for table in GAME_FACT, VERTICES, EDGES:
        if not warehouse.holds(table):
            raise LookupError(f"the table {table.name} is not stored in {output}")
    details, games, teams = read_sources(
        spark, sources, "game_details", "games", "teams"
    )
    game_ids = materialize(graph_jobs.get_season_games(games, season))
    season_games, season_details = (
        materialize(df.join(game_ids, "game_id", "left_semi"))
        for df in (games, details)
    )
    new_details = materialize(
        graph_jobs.get_unlinked_details(warehouse, season_details)
    )

    def stage_fact() -> list[StagedLoad]:
        partitions = warehouse.touched_partitions(
            GAME_FACT, season_games.select(col("season").alias("dim_season"))
        )
        existing = warehouse.read(GAME_FACT, partitions)
        new_facts = game_fact(season_details, season_games).join(
            existing, "game_id", "left_anti"
        )
        loads = [
            warehouse.stage(
                GAME_FACT, existing.unionByName(new_facts), partitions, step=step
            )
        ]
        if warehouse.holds(FACT_FINDINGS):
            date_range = season_games.agg(
                F.min("game_date_est"), F.max("game_date_est")
            ).first()
            facts_in_range = (
                warehouse.read(GAME_FACT)
                .filter(col("dim_game_date").between(*date_range))
                .unionByName(new_facts)
            )
            findings = update_fact_findings(
                warehouse.read(FACT_FINDINGS), facts_in_range, new_details
            )
            loads.append(warehouse.stage(FACT_FINDINGS, findings, step=step))
        return loads

    def stage_vertices() -> list[StagedLoad]:
        existing = warehouse.read(VERTICES)
        players = model.merge_player_vertices(existing, new_details)
        changes = materialize(
            players.union(model.game_vertices(season_games)).union(
                model.team_vertices(teams)
            )
        )
        return [
            warehouse.stage(
                VERTICES, upsert_by_key(existing, changes, VERTICES.key), step=step
            )
        ]

    def stage_edges() -> list[StagedLoad]:
        return graph_jobs.stage_new_edges(warehouse, season_details, new_details, step)

    loads = []
    for table, stage in (
        (GAME_FACT, stage_fact),
        (VERTICES, stage_vertices),
        (EDGES, stage_edges),
    ):
        loads += stage()
        if table.name == stop_after:
            return
    warehouse.publish(*loads)


def build_player_summary(
    warehouse: Warehouse, previous_vertices: DataFrame
) -> DataFrame:
    """Summarize the fact and graph tables per player, with the change type of the player's vertex in ``action``."""
    careers = model.parse_player_vertices(warehouse.read(VERTICES))
    previous = model.parse_player_vertices(previous_vertices).select(
        "player_id", col("number_of_games").alias("before")
    )
    games = warehouse.read(VERTICES, ["game"]).select(
        col("identifier").alias("object_identifier"), "type"
    )
    appearances = warehouse.read(EDGES, ["plays_in"]).join(
        games, "object_identifier", "left"
    )
    pairs = model.parse_pair_totals(warehouse.read(EDGES, PLAYER_EDGE_TYPES))
    row_count = count("*")
    count_dfs = [
        appearances.groupBy(
            col("subject_identifier").cast("bigint").alias("player_id")
        ).agg(row_count.alias("plays_in"), count("type").alias("linked_games")),
        warehouse.read(GAME_FACT)
        .groupBy(col("dim_player_id").alias("player_id"))
        .agg(row_count.alias("fact_rows")),
        pairs.groupBy(col("subject_id").alias("player_id")).agg(
            F.sum("num_games").alias("meetings"), row_count.alias("pair_edges")
        ),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "player_id", "left"),
        [previous, *count_dfs],
        careers,
    )
    action = when(isnull("before"), "insert").when(
        col("before") == col("number_of_games"), "keep"
    )
    measures = (
        coalesce(name, lit(0)).alias(name)
        for df in count_dfs
        for name in df.columns[1:]
    )
    return joined.select(
        "player_id",
        action.otherwise("update").alias("action"),
        *careers.columns[1:],
        *measures,
    )
