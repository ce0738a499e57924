"""DuckDB reference queries for the entry points that span multiple domains."""

from tallyloom.plans.actors import sql as actors
from tallyloom.plans.games import sql as games
from tallyloom.plans.graph import sql as graph
from tallyloom.plans.hosts import sql as hosts
from tallyloom.plans.players import sql as players
from tallyloom.plans.users import sql as users

DAILY_REFRESH = f"""
WITH {users.USER_BROWSER_DAYS_CTE},
dates AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS date),
host_side AS (
    SELECT d.date, count(DISTINCT host) AS known_hosts, count(*) FILTER (m.date = d.date) AS active_hosts,
           coalesce(sum(daily_hits) FILTER (m.date = d.date), 0)::BIGINT AS hits,
           coalesce(sum(daily_unique_visitors) FILTER (m.date = d.date), 0)::BIGINT AS host_visitors
    FROM dates d LEFT JOIN ({hosts.DAILY_METRICS}) m ON m.date BETWEEN DATE '2023-01-01' AND d.date GROUP BY d.date),
user_side AS (
    SELECT date, count(DISTINCT (user_id, browser_type)) FILTER (day <= date) AS known_pairs,
           count(*) FILTER (day = date) AS active_pairs
    FROM dates LEFT JOIN pair_days ON day BETWEEN DATE '2023-01-01' AND date GROUP BY date)
SELECT date, known_hosts, active_hosts, known_pairs, active_pairs, hits, host_visitors
FROM host_side JOIN user_side USING (date)"""

# Expected contents of each table after a rebuild.
REBUILT_TABLES = {
    "actors": actors.CUMULATIVE_BACKFILL,
    "actors_history_scd": actors.history(2022),
    "players": players.CUMULATIVE_BACKFILL,
    "players_scd": players.history_sql(2023),
    "host_cumulated": hosts.LISTS_BACKFILL,
    "host_activity_reduced": hosts.ARRAYS_BACKFILL,
    "user_device_days": users.DEVICE_DAYS,
    "user_devices_cumulated": users.LISTS_BACKFILL,
    "fact_game_details": games.FACT,
    "vertices": f"({graph.GAME_VERTICES}) UNION ALL ({graph.PLAYER_VERTICES}) UNION ALL ({graph.TEAM_VERTICES})",
    "edges": f"({graph.PLAYER_EDGES}) UNION ALL ({graph.PLAYS_IN_EDGES})",
}

REBUILD = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in REBUILT_TABLES.items()
)

_PLAYER_EDGE_TOTALS = f"""
SELECT subject_identifier, count(*) AS edges, sum(num_games)::BIGINT AS games, sum(subject_points)::BIGINT AS points
FROM ({graph.PLAYER_EDGES_MERGE}) GROUP BY ALL"""

SEASON_REFRESH = f"""
WITH listed AS (
    SELECT *, game_id IN (SELECT game_id FROM games WHERE season = 2022) AS is_new,
           game_id IN (SELECT game_id FROM games) AS has_header
    FROM game_details),
careers AS (
    SELECT player_id, CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'keep' END
               AS action,
           max(player_name) AS player_name, count(*) AS number_of_games, sum(pts)::BIGINT AS total_points,
           list_sort(list(DISTINCT team_id)) AS teams, count(DISTINCT game_id) AS plays_in,
           count(DISTINCT game_id) FILTER (has_header) AS linked_games,
           count(DISTINCT (game_id, team_id)) FILTER (has_header) AS fact_rows
    FROM listed GROUP BY player_id)
SELECT careers.*, coalesce(games, 0) AS meetings, coalesce(edges, 0) AS pair_edges
FROM careers LEFT JOIN ({_PLAYER_EDGE_TOTALS}) ON subject_identifier = player_id::VARCHAR"""

REPORT_TOTALS = f"""
SELECT 'vertex_types' AS report, type AS item, count(*) AS row_count, NULL::BIGINT AS points
FROM ({REBUILT_TABLES["vertices"]}) GROUP BY type
UNION ALL SELECT 'player_pairs', subject_identifier, edges, points FROM ({_PLAYER_EDGE_TOTALS})
UNION ALL SELECT 'fact_with_teams', team_id::VARCHAR, count(*), sum(m_pts)::BIGINT
FROM ({games.FACT_WITH_TEAMS}) GROUP BY team_id"""


def _purge_changes_sql(table: str, key: str, date: str, value: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, {date} AS date, count(*) FILTER (after IS NULL) AS deleted,
           count(*) FILTER (after <> before) AS updated, count(*) FILTER (after = before) AS unchanged
    FROM (SELECT {key}, {date}, {value} AS before FROM ({REBUILT_TABLES[table]}))
    LEFT JOIN (WITH web_events AS (FROM spared) SELECT {key}, {date}, {value} AS after FROM ({REBUILT_TABLES[table]}))
        USING ({key}, {date})
    GROUP BY {date}"""


CRAWLER_PURGE = f"""
WITH crawlers AS (SELECT user_id FROM web_events JOIN devices USING (device_id) WHERE contains(browser_type, 'Bot')),
spared AS (FROM web_events ANTI JOIN crawlers USING (user_id))
{_purge_changes_sql("user_device_days", "user_id, browser_type", "event_time", "row_num")}
UNION ALL {_purge_changes_sql("user_devices_cumulated", "user_id, browser_type", "date", "device_activity_datelist")}
UNION ALL {_purge_changes_sql("host_cumulated", "host", "date", "host_activity_datelist")}
UNION ALL {_purge_changes_sql("host_activity_reduced", "host", "month", "list_sum(hit_array)")}"""
