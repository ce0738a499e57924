"""Reference implementations of the graph queries in DuckDB SQL, using plain self-joins."""

from tallyloom.plans.games.sql import HEADERS, order_by_desc, lines

_DETAILS_CTE = lines("game_id, player_id")

_PAIRS_CTE = f"""{_DETAILS_CTE},
pairs AS (
    SELECT s.player_id::VARCHAR AS subject_identifier, o.player_id::VARCHAR AS object_identifier,
           if(s.team_abbreviation = o.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
           count(*) AS num_games, sum(s.pts)::BIGINT AS subject_points, sum(o.pts)::BIGINT AS object_points,
           count(*) FILTER (game_id IN (SELECT game_id FROM games WHERE season = 2022)) AS new_games
    FROM lines s JOIN lines o USING (game_id)
    WHERE s.player_id > o.player_id AND s.player_name <> o.player_name GROUP BY 1, 2, 3)"""

_TEAMMATES_CTE = """
players AS (SELECT DISTINCT player_id FROM game_details),
teammates AS (
    SELECT p.player_id, q.player_id AS partner_id, count(DISTINCT game_id) AS num_games
    FROM game_details p JOIN game_details q USING (game_id, team_id) WHERE p.player_id <> q.player_id GROUP BY ALL),
degrees AS (
    SELECT player_id, count(partner_id) AS degree FROM players LEFT JOIN teammates USING (player_id) GROUP BY 1)"""


def _properties_sql(fields: str) -> str:
    return f"to_json(struct_pack({fields}))::VARCHAR AS properties"


def _vertex_columns_sql(vertex_type: str, fields: str) -> str:
    return f"{vertex_type}_id::VARCHAR AS identifier, '{vertex_type}' AS type, {_properties_sql(fields)}"


def _edge_columns_sql(
    subject_col: str, object_col: str, object_type: str, edge_type: str, fields: str
) -> str:
    return f"""
    {subject_col}::VARCHAR AS subject_identifier, 'player' AS subject_type, {object_col}::VARCHAR AS object_identifier,
    '{object_type}' AS object_type, {edge_type} AS edge_type, {_properties_sql(fields)}"""


GAME_VERTICES = f"""
WITH {HEADERS}
SELECT {_vertex_columns_sql("game", "pts_home, pts_away, winning_team := if(home_team_wins = 1, home_team_id, visitor_team_id)")}
FROM headers"""

_CAREERS = """(
    SELECT player_id, max(player_name) AS player_name, count(*) AS number_of_games, sum(pts)::BIGINT AS total_points,
           list_sort(list(DISTINCT team_id)) AS teams
    FROM game_details GROUP BY ALL)"""

PLAYER_VERTICES = f"SELECT {_vertex_columns_sql('player', 'player_name, number_of_games, total_points, teams')} FROM {_CAREERS}"

TEAM_VERTICES = f"""
SELECT {_vertex_columns_sql("team", "abbreviation, nickname, city, arena, year_founded := yearfounded")} FROM teams
QUALIFY row_number() OVER (
    PARTITION BY team_id ORDER BY {order_by_desc(["abbreviation", "nickname", "city", "arena", "yearfounded"])}) = 1"""

_TOTALS = "num_games, subject_points, object_points"

PLAYER_EDGES = f"""
WITH {_PAIRS_CTE} SELECT {_edge_columns_sql("subject_identifier", "object_identifier", "player", "edge_type", _TOTALS)} FROM pairs"""

PLAYS_IN_EDGES = f"""
WITH {_DETAILS_CTE}
SELECT {_edge_columns_sql("player_id", "game_id", "game", "'plays_in'", "start_position, pts, team_id, team_abbreviation")}
FROM lines"""

PLAYS_ON_EDGES = f"""
WITH {lines("game_id, team_id, player_id")}
SELECT {_edge_columns_sql("player_id", "team_id", "team", "'plays_on'", "num_games := count(*), total_points := sum(pts)::BIGINT")}
FROM lines GROUP BY player_id, team_id"""

VERTEX_TYPE_COUNTS = """
SELECT type, count(DISTINCT id) AS vertices
FROM (SELECT 'game' AS type, game_id AS id FROM games
      UNION ALL SELECT 'player', player_id FROM game_details UNION ALL SELECT 'team', team_id FROM teams)
GROUP BY type"""

BUILD = f"""
WITH {_PAIRS_CTE}
SELECT 'vertex' AS element, 'game' AS type, count(DISTINCT game_id) AS row_count FROM games
UNION ALL SELECT 'vertex', 'player', count(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'vertex', 'team', count(DISTINCT team_id) FROM teams
UNION ALL SELECT 'edge', 'plays_in', count(*) FROM lines
UNION ALL SELECT 'edge', 'shares_team', count(*) FROM pairs WHERE edge_type = 'shares_team'
UNION ALL SELECT 'edge', 'plays_against', count(*) FROM pairs WHERE edge_type = 'plays_against'"""

PLAYER_EDGES_MERGE = f"""
WITH {_PAIRS_CTE}
SELECT * EXCLUDE new_games, CASE new_games WHEN num_games THEN 'insert' WHEN 0 THEN 'keep' ELSE 'update' END AS action
FROM pairs"""

PLAYER_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT subject_identifier, player_name, object_identifier, edge_type,
       number_of_games / if(total_points = 0, 1, total_points) AS games_per_point,
       subject_points::VARCHAR AS subject_points, num_games::VARCHAR AS num_games
FROM pairs JOIN {_CAREERS} ON subject_identifier = player_id::VARCHAR"""

MAX_POINTS = f"""
SELECT c.player_name, max(pts) AS max_points FROM {_CAREERS} c JOIN game_details USING (player_id)
GROUP BY ALL ORDER BY max_points DESC NULLS FIRST"""

TEAMMATE_WEIGHTS = f"WITH {_TEAMMATES_CTE} FROM teammates"

TOP_PARTNERS = f"""
WITH {_TEAMMATES_CTE}
SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY num_games DESC, partner_id))::INT AS place,
       partner_id, num_games
FROM teammates QUALIFY place <= 3"""

VERTEX_DEGREES = """
WITH met AS (
    SELECT p.player_id, bool_or(p.team_id = q.team_id) AS beside, bool_or(p.team_id <> q.team_id) AS against
    FROM game_details p JOIN game_details q USING (game_id) WHERE p.player_id <> q.player_id
    GROUP BY p.player_id, q.player_id)
SELECT player_id, num_games, num_teams, count(*) FILTER (beside) AS teammates, count(*) FILTER (against) AS opponents,
       count(*) FILTER (beside AND against) AS both_roles
FROM (SELECT player_id, count(DISTINCT game_id) AS num_games, count(DISTINCT team_id) AS num_teams
      FROM game_details GROUP BY ALL)
LEFT JOIN met USING (player_id) GROUP BY ALL"""

TEAMMATE_TRIANGLES = f"""
WITH {_TEAMMATES_CTE},
corners AS (
    SELECT x.player_id, count(*) AS found
    FROM teammates x JOIN teammates y ON x.player_id = y.player_id AND x.partner_id < y.partner_id
    JOIN teammates z ON z.player_id = x.partner_id AND z.partner_id = y.partner_id GROUP BY ALL)
SELECT player_id, degree, coalesce(found, 0) AS triangles,
       if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM degrees LEFT JOIN corners USING (player_id)"""
