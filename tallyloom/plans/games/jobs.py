"""Job that loads the game fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.box_score import is_playing_time
from tallyloom.functions.json_text import json_array
from tallyloom.operators.quality import find_domain_violations, find_key_violations
from tallyloom.plans.games.model import (
    DECLARED_KEY,
    FACT_FINDINGS,
    GAME_FACT,
    game_fact,
)
from tallyloom.sources.warehouse import StagedLoad, Warehouse


def compute_fact_findings(fact: DataFrame, details: DataFrame) -> DataFrame:
    """Return non-blocking data quality findings: duplicate declared keys and unparseable playing times."""
    duplicate_keys = find_key_violations(
        fact.select(*DECLARED_KEY), DECLARED_KEY
    ).select(
        lit("shared_declared_key").alias("finding"),
        json_array(*DECLARED_KEY).alias("value"),
        "row_count",
    )
    invalid_minutes = find_domain_violations(
        details, {"min_text": is_playing_time(col("min_text"))}
    ).select(
        lit("unreadable_minutes").alias("finding"),
        col("bad_value").alias("value"),
        "row_count",
    )
    return duplicate_keys.unionByName(invalid_minutes)


def update_fact_findings(
    existing: DataFrame, fact: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Merge findings for ``new_lines`` into ``existing``. ``fact`` must contain all old and new rows for their dates.

    Duplicate key counts are recomputed and can only grow, so the maximum is kept. Unparseable time counts are summed.
    """
    row_count = when(
        col("finding") == "shared_declared_key", F.max("row_count")
    ).otherwise(F.sum("row_count"))
    return (
        existing.unionByName(compute_fact_findings(fact, new_lines))
        .groupBy(*FACT_FINDINGS.key)
        .agg(row_count.alias("row_count"))
    )


def stage_fact(
    warehouse: Warehouse, details: DataFrame, games: DataFrame
) -> list[StagedLoad]:
    """Stage ``fact_game_details`` and its data quality findings."""
    staged_fact = warehouse.stage(GAME_FACT, game_fact(details, games))
    return [
        staged_fact,
        warehouse.stage(
            FACT_FINDINGS, compute_fact_findings(staged_fact.rows, details)
        ),
    ]


def load_fact(warehouse: Warehouse, details: DataFrame, games: DataFrame) -> DataFrame:
    """Overwrite ``fact_game_details`` and ``fact_game_details_findings``, and return the fact table."""
    warehouse.publish(*stage_fact(warehouse, details, games))
    return warehouse.read(GAME_FACT)
