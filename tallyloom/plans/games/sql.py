"""Reference implementations of the game queries in DuckDB SQL."""

PLAYING_TIME_REGEX = r"'[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?'"

_STAT_COLUMNS = "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()
_LINE_COLUMNS = (
    "team_id team_abbreviation player_name start_position comment_text min_text".split()
    + _STAT_COLUMNS
)
_HEADER_COLUMNS = (
    "season home_team_id visitor_team_id pts_home pts_away home_team_wins".split()
)


def order_by_desc(columns: list[str]) -> str:
    """Build an ORDER BY list that sorts each column in descending order, nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def lines(key: str) -> str:
    """Build the ``lines`` CTE, which deduplicates game details by ``key``."""
    order_by = order_by_desc(["pts", *_LINE_COLUMNS])
    return f"lines AS (FROM game_details QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


HEADERS = f"""
headers AS (
    FROM games
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date_est, {order_by_desc(_HEADER_COLUMNS)}) = 1)"""

JOINED = f"""{HEADERS}, {lines("game_id, team_id, player_id")},
joined AS (
    SELECT *, CASE WHEN regexp_full_match(min_text, {PLAYING_TIME_REGEX})
                   THEN split_part(min_text, ':', 1)::DOUBLE + split_part(min_text, ':', 2)::DOUBLE / 60 END AS played
    FROM lines JOIN headers USING (game_id))"""

FACT = f"""
WITH {JOINED}
SELECT game_id, game_date_est AS dim_game_date,
       {", ".join(f"{c} AS dim_{c}" for c in ("season", "team_id", "player_id", "player_name", "start_position"))},
       team_id = home_team_id AS dim_is_playing_at_home, (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
       (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
       (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team, played::FLOAT AS m_minutes,
       {", ".join(f"{stat} AS m_{stat}" for stat in _STAT_COLUMNS)}
FROM joined"""

FACT_FINDINGS = f"""
WITH {JOINED}
SELECT 'shared_declared_key' AS finding, json_array(game_date_est, team_id, player_id)::VARCHAR AS value,
       count(*) AS row_count
FROM joined GROUP BY ALL HAVING row_count > 1
UNION ALL
SELECT 'unreadable_minutes', min_text, count(*) FROM game_details
WHERE NOT regexp_full_match(min_text, {PLAYING_TIME_REGEX}) GROUP BY ALL"""

FACT_WITH_TEAMS = f"FROM teams JOIN ({FACT}) ON team_id = dim_team_id"

_TOTALS = """count(*) AS fact_rows, count(DISTINCT game_id) AS num_games, sum(pts)::BIGINT AS points,
             max(pts) AS best_points FROM joined"""

FACT_ROLLUPS = f"""
WITH {JOINED}
SELECT 'player_team' AS grain, player_id, team_id, NULL::INT AS season, {_TOTALS} GROUP BY player_id, team_id
UNION ALL SELECT 'player_season', player_id, NULL, season, {_TOTALS} GROUP BY player_id, season
UNION ALL SELECT 'team', NULL, team_id, NULL, {_TOTALS} GROUP BY team_id
UNION ALL SELECT 'total', NULL, NULL, NULL, {_TOTALS} HAVING count(*) > 0"""

PLAYER_AVAILABILITY = f"""
WITH {JOINED}
SELECT player_id, count(*) AS listed, count(*) FILTER (comment_text LIKE '%DNP%') AS did_not_play,
       count(*) FILTER (comment_text LIKE '%DND%') AS did_not_dress,
       count(*) FILTER (comment_text LIKE '%NWT%') AS not_with_team,
       count(*) FILTER (regexp_matches(comment_text, 'DNP|DND|NWT')) / count(*) AS absence_rate, sum(played) AS minutes
FROM joined GROUP BY player_id"""

TOP_SCORERS = f"""
WITH {HEADERS}, {lines("game_id, player_id")}
SELECT season, player_id, (rank() OVER (PARTITION BY season ORDER BY sum(pts) DESC))::INT AS place,
       sum(pts)::BIGINT AS points, count(*) AS num_games, avg(pts) AS points_per_game
FROM lines JOIN headers USING (game_id) WHERE season IS NOT NULL AND pts IS NOT NULL
GROUP BY season, player_id QUALIFY place <= 10"""

STANDINGS = f"""
WITH {HEADERS},
used AS (FROM headers WHERE season IS NOT NULL AND home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)),
results AS (
    SELECT *, home_team_id AS team_id, home_team_wins = 1 AS won, pts_home::BIGINT - pts_away AS lead FROM used
    UNION ALL SELECT *, visitor_team_id, home_team_wins = 0, pts_away::BIGINT - pts_home FROM used),
numbered AS (
    SELECT *, count(*) FILTER (NOT won) OVER (PARTITION BY season, team_id ORDER BY game_date_est, game_id) AS lost
    FROM results)
SELECT season, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) FILTER (won AND team_id = home_team_id) AS home_wins, coalesce(sum(lead), 0)::BIGINT AS margin,
       max(run) AS longest_win_run
FROM (SELECT *, count(*) FILTER (won) OVER (PARTITION BY season, team_id, lost) AS run FROM numbered)
GROUP BY season, team_id"""

TEAM_STINTS = f"""
WITH {HEADERS}, {lines("game_id, player_id")},
moves AS (
    SELECT player_id, team_id, game_id, game_date_est,
           team_id IS DISTINCT FROM lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS moved
    FROM lines JOIN headers USING (game_id))
SELECT player_id, stint, team_id, min(game_date_est) AS first_date, max(game_date_est) AS last_date,
       count(*) AS num_games, stint = max(stint) OVER (PARTITION BY player_id) AS is_current
FROM (SELECT *, (count_if(moved) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id))::INT AS stint
      FROM moves)
GROUP BY player_id, stint, team_id"""

SCORE_RECONCILIATION = f"""
WITH {HEADERS}, {lines("game_id, team_id, player_id")},
sides AS (
    SELECT game_id, 'home' AS side, home_team_id AS team_id, pts_home AS header_points FROM headers
    UNION ALL SELECT game_id, 'away', visitor_team_id, pts_away FROM headers)
SELECT game_id, side, team_id, header_points, sum(pts)::BIGINT AS line_points, header_points - line_points AS difference
FROM sides LEFT JOIN lines USING (game_id, team_id)
GROUP BY game_id, side, team_id, header_points HAVING difference IS DISTINCT FROM 0"""
