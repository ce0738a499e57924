"""Helpers for generating and writing small source tables. All test data is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources.raw import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "FLOAT": pa.float32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# Empty, padded, quoted and near-duplicate strings. The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Ana",
    "ana",
    "Ana ",
    "null",
    'O"Neil \\ /',
    "tab\tline\n",
    "Zoë",
    "星",
    "～",
    "\U0001f600",
]


def get_arrow_schema(source_name: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[source_name].split(","))
    return pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in columns])


def write_source_parquet(path: Path, source_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of ``source_name``. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, get_arrow_schema(source_name)), path)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all seven source tables and return the folder path. Omitted tables are written empty."""
    for source_name in SCHEMAS:
        write_source_parquet(
            folder / f"{source_name}.parquet", source_name, tables.get(source_name, [])
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables with low cardinality, so nulls, ties, duplicates and boundary cases often co-occur."""
    rng = random.Random(seed)
    row_generators = {
        "web_events": (_generate_event, 900),
        "devices": (_generate_device, 45),
        "actor_films": (_generate_actor_film, 400),
        "player_seasons": (_generate_player_season, 160),
        "games": (_generate_game, 70),
        "game_details": (_generate_game_detail, 420),
        "teams": (_generate_team, 9),
    }
    tables = {}
    for source_name, (generate_row, row_count) in row_generators.items():
        rows = [generate_row(rng) for _ in range(row_count)]
        rows += rng.choices(rows, k=row_count // 8) + [rows[0]] * (row_count // 3)
        tables[source_name] = rng.sample(rows, len(rows))
    tables["web_events"] += _generate_traffic_spike_events()
    return tables


def exclude_season(tables: dict[str, list[dict]], season: int) -> dict[str, list[dict]]:
    """Return the tables without the header and detail rows of any game that has a header in ``season``."""
    excluded_ids = {
        game["game_id"] for game in tables["games"] if game.get("season") == season
    }
    filtered_tables = {
        name: [row for row in tables[name] if row["game_id"] not in excluded_ids]
        for name in ("games", "game_details")
    }
    return tables | filtered_tables


def _random_choice_or_null(rng: random.Random, values, null_probability: float = 0.12):
    return None if rng.random() < null_probability else rng.choice(values)


def _generate_event(rng: random.Random) -> dict:
    day_offsets = [-33, -3, -2, -1, 0, 1, 2, 9, 16, 17, *range(19, 26), 29, 30, 31, 32]
    day = datetime(2023, 1, 1) + timedelta(rng.choice(day_offsets))
    event_time = day + timedelta(
        minutes=rng.choice([0, 30, 60, 700, 1410]),
        microseconds=rng.choice([0, 0, -1, 1]),
    )
    load_delay = rng.choice(
        [timedelta(minutes=5)] * 5
        + [timedelta(1), timedelta(1, microseconds=1), timedelta(20)]
    )
    user_id = rng.choice([-3, 0, 0, 0, 1, 1, 2**40, *range(2, 30, 2)])
    return {
        "user_id": _random_choice_or_null(rng, [user_id]),
        "device_id": (
            None
            if user_id == 2
            else _random_choice_or_null(
                rng,
                [user_id % 31, user_id % 31 + 1, user_id % 31 + 2 * (user_id % 3 == 0)],
            )
        ),
        "host": _random_choice_or_null(
            rng,
            ["a.example"] * 12
            + EDGE_CASE_STRINGS
            + [f"rare{rng.randrange(20)}.example"],
            0.05,
        ),
        "event_time": _random_choice_or_null(rng, [event_time], 0.05),
        "url": "/",
        "loaded_at": event_time + load_delay,
    }


def _generate_traffic_spike_events() -> list[dict]:
    """Generate anonymous traffic at exactly three times the baseline for one host, and just above that for another."""
    daily_hits = [
        ("level.example", 1, 49),
        ("level.example", 8, 21),
        ("spike.example", 1, 49),
        ("spike.example", 8, 22),
    ]
    return [
        {
            "host": host,
            "event_time": datetime(2023, 1, day),
            "loaded_at": datetime(2023, 1, day, 1),
        }
        for host, day, count in daily_hits
        for _ in range(count)
    ]


def _generate_device(rng: random.Random) -> dict:
    return {
        "device_id": rng.randrange(30),
        "browser_type": _random_choice_or_null(rng, EDGE_CASE_STRINGS[:7]),
    }


def _generate_actor_film(rng: random.Random) -> dict:
    actor_index = min(rng.randrange(40), rng.randrange(40))
    load_times = [
        datetime(2000, 1, 1),
        datetime(2015, 1, 1),
        datetime(2021, 12, 31, 23),
        datetime(2022, 1, 1),
    ]
    return {
        "actorid": f"a{actor_index}" if actor_index else "",
        "actor": _random_choice_or_null(rng, EDGE_CASE_STRINGS, 0.4),
        "filmid": f"f{rng.randrange(25)}",
        "film": _random_choice_or_null(rng, EDGE_CASE_STRINGS),
        "film_year": _random_choice_or_null(
            rng, [1969, 1970, 1971, 1999, *range(2016, 2024)]
        ),
        "votes": _random_choice_or_null(rng, [0, 10, 1e6]),
        "rating": _random_choice_or_null(rng, [3, 6, 6.5, 7, 7.9, 8, 8.1, 9.5]),
        "loaded_at": rng.choice(load_times),
    }


def _generate_player_season(rng: random.Random) -> dict:
    attributes = ("height", "college", "country", "draft_year", "draft_number")
    return {
        "player_name": rng.choice(
            EDGE_CASE_STRINGS + [f"Player {rng.randrange(20)}"] * 3
        ),
        "season": rng.choice([1995, 1996, 1997, 2000, 2001, 2002, *range(2020, 2025)]),
        **{
            attribute: _random_choice_or_null(rng, ["", "1", "Not drafted"], 0.4)
            for attribute in attributes
        },
        "gp": _random_choice_or_null(rng, [1, 82]),
        **{
            stat: _random_choice_or_null(rng, [0, 3.3, 15, 15.1, 20, 20.1])
            for stat in ("pts", "reb", "ast")
        },
    }


def _generate_game(rng: random.Random) -> dict:
    season = rng.choice([2021, 2022])
    return {
        "game_id": rng.randrange(3, 55),
        "game_date_est": date(season, 10, 30) + timedelta(rng.randrange(4)),
        "season": _random_choice_or_null(rng, [season]),
        **{
            column: _random_choice_or_null(rng, [1, 2, 3, 9], 0.05)
            for column in ("home_team_id", "visitor_team_id")
        },
        **{
            column: _random_choice_or_null(rng, [0, 7, 14, 30])
            for column in ("pts_home", "pts_away")
        },
        "home_team_wins": _random_choice_or_null(rng, [1, 1, 1, 0, 0, -1], 0.05),
    }


def _generate_game_detail(rng: random.Random) -> dict:
    game_id = rng.randrange(50)
    playing_times = [
        "34:07",
        "0:00",
        "34.5:07.25",
        "34",
        "17:",
        ":5",
        "1:2:3",
        "n/a",
        "",
        "12:30\n",
        " 1:30",
        "-1:30",
        "٣:٣٠",
    ]
    return {
        "game_id": game_id,
        "team_id": rng.choice([1, 1, 2, 2, 3, 9]),
        "team_abbreviation": _random_choice_or_null(rng, ["AAA", "BBB", "aaa", ""]),
        "player_id": game_id // 2 + game_id // 20 * 10 + rng.randrange(-2, 4),
        "player_name": _random_choice_or_null(rng, EDGE_CASE_STRINGS),
        "start_position": _random_choice_or_null(rng, ["G", "F", "C", "g", ""], 0.4),
        "comment_text": _random_choice_or_null(
            rng, ["DNP - rest", "DND, NWT", "dnp", "", "note\nNWT"], 0.6
        ),
        "min_text": _random_choice_or_null(rng, playing_times),
        **{
            stat: _random_choice_or_null(rng, [0, 1, 5], 0.05)
            for stat in ("fgm", "reb", "ast", "stl", "blk", "plus_minus")
        },
        "pts": _random_choice_or_null(rng, [0, 0, 7, 30], 0.3),
    }


def _generate_team(rng: random.Random) -> dict:
    return {
        "team_id": rng.randrange(1, 6),
        "abbreviation": _random_choice_or_null(rng, ["AAA", "BBB"], 0.3),
        **{
            column: _random_choice_or_null(rng, EDGE_CASE_STRINGS, 0.25)
            for column in ("nickname", "city", "arena")
        },
        "yearfounded": _random_choice_or_null(rng, [1946, 2002], 0.3),
    }
