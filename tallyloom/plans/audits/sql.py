"""DuckDB reference SQL for the audit queries."""

from tallyloom.plans.games.sql import PLAYING_TIME_REGEX, JOINED


def _key_violations_sql(table: str, key: str, relation: str | None = None) -> str:
    return f"""
    SELECT '{table}' AS table_name, json_array({key})::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows, {key.replace(",", " IS NULL OR")} IS NULL AS has_null
    FROM {relation or table} t GROUP BY {key} HAVING row_count > 1 OR has_null"""


def _domain_violations_sql(table: str, column: str, valid_condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, v::VARCHAR AS bad_value, count(*) AS row_count
    FROM (SELECT {column} AS v FROM {table}) WHERE v IS NOT NULL AND NOT ({valid_condition}) GROUP BY v"""


def _orphans_sql(table: str, column: str, parent_table: str, parent_column: str) -> str:
    return f"""
    SELECT '{table}.{column}' AS source_column, {column} AS missing_id, count(*) AS row_count FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_column} FROM {parent_table}) GROUP BY {column}"""


KEY_VIOLATIONS = f"WITH {JOINED}" + " UNION ALL ".join(
    [
        _key_violations_sql("actor_films", "actorid, filmid"),
        _key_violations_sql("player_seasons", "player_name, season"),
        _key_violations_sql("devices", "device_id, browser_type"),
        _key_violations_sql("games", "game_id"),
        _key_violations_sql("teams", "team_id"),
        _key_violations_sql("game_details", "game_id, team_id, player_id"),
        _key_violations_sql(
            "fact_game_details", "game_date_est, team_id, player_id", "joined"
        ),
    ]
)

DOMAIN_VIOLATIONS = " UNION ALL ".join(
    [
        _domain_violations_sql(
            "game_details", "start_position", "v IN ('G', 'F', 'C')"
        ),
        _domain_violations_sql(
            "game_details",
            "team_abbreviation",
            "EXISTS (FROM teams WHERE abbreviation = v)",
        ),
        _domain_violations_sql(
            "game_details",
            "comment_text",
            "v LIKE '%DNP%' OR v LIKE '%DND%' OR v LIKE '%NWT%'",
        ),
        _domain_violations_sql(
            "game_details", "min_text", f"regexp_full_match(v, {PLAYING_TIME_REGEX})"
        ),
        _domain_violations_sql("games", "home_team_wins", "v IN (0, 1)"),
    ]
)

ORPHAN_IDS = " UNION ALL ".join(
    [
        _orphans_sql("web_events", "device_id", "devices", "device_id"),
        _orphans_sql("game_details", "game_id", "games", "game_id"),
        _orphans_sql("games", "game_id", "game_details", "game_id"),
        _orphans_sql("game_details", "team_id", "teams", "team_id"),
        _orphans_sql("games", "home_team_id", "teams", "team_id"),
        _orphans_sql("games", "visitor_team_id", "teams", "team_id"),
    ]
)
