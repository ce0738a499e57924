"""Build and maintain a dimensional warehouse from raw Parquet sources."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.actors.jobs import refresh_actors, restate_actors
from tallyloom.plans.graph.jobs import CORE_PARTS, PARTS, build_graph
from tallyloom.plans.periods import FIRST_DAY
from tallyloom.plans.players.jobs import refresh_players
from tallyloom.plans.upkeep.catalog import register_views
from tallyloom.plans.upkeep.daily import refresh_activity, repair_activity
from tallyloom.plans.upkeep.purge import purge_users
from tallyloom.plans.upkeep.rebuild import Horizon, rebuild_warehouse
from tallyloom.plans.upkeep.season import add_season
from tallyloom.plans.upkeep.stored_reports import REPORTS, write_reports
from tallyloom.session import build_session
from tallyloom.sources.raw import read_sources
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.actors import ActorHistoryStream
from tallyloom.streaming.games import GameFactStream
from tallyloom.streaming.hosts import DailyMetricsStream, MonthArraysStream
from tallyloom.streaming.users import DateListStream, DeviceDaysStream, SessionStream

DOMAINS = (
    "actors",
    "players",
    "hosts",
    "users",
    "games",
    "graph",
    "audits",
    "sketches",
    "forecasts",
)

# Maps each stream name to its job class and the static sources it joins.
STREAMS = {
    "host-daily-metrics": (DailyMetricsStream, []),
    "host-month-arrays": (MonthArraysStream, []),
    "user-device-days": (DeviceDaysStream, ["devices"]),
    "user-date-lists": (DateListStream, ["devices"]),
    "user-sessions": (SessionStream, []),
    "actor-history": (ActorHistoryStream, []),
    "game-fact": (GameFactStream, []),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each domain's ``queries`` module, keyed by ``domain.function``."""
    queries = {}
    for domain in DOMAINS:
        module = import_module(f"tallyloom.plans.{domain}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{domain}.{name}"] = function
    return queries


def run_rebuild(
    spark: SparkSession, sources: str, output: str, run: str, **horizon
) -> DataFrame:
    return rebuild_warehouse(spark, sources, output, run, Horizon(**horizon))


def run_stream(
    spark: SparkSession,
    sources: str,
    output: str,
    name: str,
    every: str | None,
    files_per_batch: int | None,
    buckets: int | None,
    seed_from: str | None,
    keep_versions: int | None,
) -> None:
    stream_cls, static_sources = STREAMS[name]
    for option, value, required_attr in ("--buckets", buckets, "buckets"), (
        "--seed-from",
        seed_from,
        "seed",
    ):
        if value and not hasattr(stream_cls, required_attr):
            raise SystemExit(f"the stream {name} takes no {option}")
    layout = {"buckets": buckets} if buckets else {}
    job = stream_cls(
        Warehouse(spark, output, keep_versions),
        *read_sources(spark, sources, *static_sources),
        **layout,
    )
    if seed_from:
        job.seed(*read_sources(spark, seed_from, *job.inputs))
    job.start(sources, every, files_per_batch).awaitTermination()


def run_purge(spark: SparkSession, sources: str, output: str, users: str) -> DataFrame:
    return purge_users(spark, sources, output, spark.read.parquet(users))


def run_query(
    spark: SparkSession, sources: str, output: str | None, name: str
) -> DataFrame | None:
    result = discover_queries()[name](spark, sources)
    return result.write.parquet(output) if output else result


def run_sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    register_views(Warehouse(spark, warehouse))
    return spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per entry point. Option names match the job's parameter names."""
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--sources", required=True, help="folder of the raw tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder of the warehouse"
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_retention_option(subparser: argparse.ArgumentParser) -> None:
        help_text = "remove this run's own loads once none of so many latest publications names them (default: never)"
        subparser.add_argument("--keep-versions", type=int, help=help_text)

    def add_refresh_command(
        name: str, job: Callable, tables: str, unit: str, parse: Callable
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name, job, f"bring {tables} up to a target {unit}, resuming after a stop"
        )
        subparser.add_argument(f"--target-{unit}", type=parse, required=True)
        subparser.add_argument(
            "--backfill-through",
            type=parse,
            help="where the first run's backfill ends (default: target)",
        )
        add_retention_option(subparser)
        return subparser

    run_help = "name of this run: repeat it to complete a stopped run, change it to load everything afresh"
    rebuild = add_command(
        "rebuild", run_rebuild, "rebuild and validate all eleven modelled tables"
    )
    rebuild.add_argument("--run", required=True, help=run_help)
    for field in fields(Horizon):
        parse = date.fromisoformat if field.type is date else int
        option = f"--{field.name.replace('_', '-')}"
        rebuild.add_argument(
            option, type=parse, default=field.default, help="default: %(default)s"
        )

    graph = add_command(
        "build-graph", build_graph, "load the vertices and edges of the property graph"
    )
    graph.add_argument("--run", required=True, help=run_help)
    graph.add_argument("--parts", nargs="+", choices=PARTS, default=CORE_PARTS)

    add_refresh_command(
        "refresh-actors", refresh_actors, "actors and their history", "year", int
    )
    add_refresh_command(
        "refresh-players", refresh_players, "players and their history", "season", int
    )
    activity = add_refresh_command(
        "refresh-activity",
        refresh_activity,
        "the activity tables",
        "day",
        date.fromisoformat,
    )
    activity.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=FIRST_DAY,
        help="default: %(default)s",
    )

    season = add_command(
        "add-season",
        add_season,
        "add a season to the game fact and the graph, resuming after a stop",
    )
    season.add_argument("--season", type=int, required=True)
    restate = add_command(
        "restate-actors",
        restate_actors,
        "correct the actor tables for credits that came late",
    )
    restate.add_argument(
        "--loaded-after",
        type=date.fromisoformat,
        required=True,
        help="the last day already applied",
    )
    repair = add_command(
        "repair-activity",
        repair_activity,
        "correct the activity tables for events that came late",
    )
    repair.add_argument(
        "--loaded-after",
        type=datetime.fromisoformat,
        help="when the last repair ran (default: never)",
    )
    purge = add_command(
        "purge-users", run_purge, "take users out of the activity tables"
    )
    purge.add_argument(
        "--users", required=True, help="Parquet table with their user_id"
    )

    stream = add_command(
        "stream", run_stream, "keep a table current as source files arrive"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '10 minutes' (default: catch up once)",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--buckets",
        type=int,
        help="number of folders of a table without a time partition",
    )
    stream.add_argument(
        "--seed-from",
        help="for game-fact: folder of the raw tables from before the stream",
    )
    add_retention_option(stream)

    report = commands.add_parser(
        "report",
        help="write reports from the stored tables and print their control totals",
    )
    report.add_argument("names", nargs="+", choices=REPORTS)
    report.add_argument("--warehouse", required=True, help="folder of the warehouse")
    report.add_argument(
        "--output", required=True, help="folder in which each report gets a new folder"
    )
    report.add_argument("--sources", help="folder of the raw tables, for teams")
    report.set_defaults(job=write_reports)

    sql = commands.add_parser(
        "sql", help="run Spark SQL on the modelled tables and print the first rows"
    )
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True, help="folder of the warehouse")
    sql.set_defaults(job=run_sql)

    queries = discover_queries()
    query_help = "\n".join(
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    query = commands.add_parser(
        "query",
        help="run a ready-made job or report on the raw tables",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("--sources", required=True, help="folder of the raw tables")
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: print the first rows)",
    )
    query.set_defaults(job=run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result if it has one."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    result = options.pop("job")(build_session(), **options)
    if result is not None:
        result.show(truncate=60)
