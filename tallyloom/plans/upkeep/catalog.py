"""Catalog of the eleven modelled tables, with helpers to count their rows and register SQL views."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyloom.plans.actors.model import ACTOR_HISTORY, ACTORS
from tallyloom.plans.games.model import GAME_FACT
from tallyloom.plans.graph.model import EDGES, VERTICES
from tallyloom.plans.hosts.model import HOST_ACTIVITY_REDUCED, HOST_CUMULATED
from tallyloom.plans.players.model import PLAYER_HISTORY, PLAYERS
from tallyloom.plans.users.model import USER_DEVICE_DAYS, USER_DEVICES_CUMULATED
from tallyloom.sources.warehouse import Warehouse

TABLES = (
    ACTORS,
    ACTOR_HISTORY,
    PLAYERS,
    PLAYER_HISTORY,
    HOST_CUMULATED,
    HOST_ACTIVITY_REDUCED,
    USER_DEVICE_DAYS,
    USER_DEVICES_CUMULATED,
    GAME_FACT,
    VERTICES,
    EDGES,
)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the number of published rows in each table."""
    counts = (
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in TABLES
    )
    return reduce(DataFrame.unionByName, counts)


def register_views(warehouse: Warehouse) -> None:
    """Register the currently published version of each table as a temporary view with the same name."""
    for table in TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
