"""DuckDB reference SQL for the forecast queries, excluding the model-generated columns."""

from tallyloom.plans.games.sql import HEADERS, lines

ACTOR_RATINGS = """
SELECT actorid, arg_max(rating, film_year) FILTER (film_year < 2022) AS last_rating,
       max(rating) FILTER (film_year = 2022) AS actual_rating
FROM (SELECT actorid, film_year, avg(rating::DOUBLE) AS rating FROM actor_films WHERE rating IS NOT NULL GROUP BY ALL)
GROUP BY actorid HAVING last_rating IS NOT NULL AND actual_rating IS NOT NULL"""

PLAYER_POINTS = """
SELECT player_name, arg_max(pts, season) FILTER (season < 2023) AS last_pts,
       max(pts) FILTER (season = 2023) AS actual_pts
FROM (SELECT player_name, season, max(pts) AS pts FROM player_seasons WHERE pts IS NOT NULL GROUP BY ALL)
GROUP BY player_name HAVING last_pts IS NOT NULL AND actual_pts IS NOT NULL"""

USER_RETURNS = """
SELECT user_id, (count(*) FILTER (day BETWEEN DATE '2023-01-18' AND DATE '2023-01-24'))::INT AS recent_days,
       bool_or(day BETWEEN DATE '2023-01-25' AND DATE '2023-01-31') AS returned
FROM (SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events WHERE user_id IS NOT NULL)
GROUP BY user_id HAVING min(day) <= DATE '2023-01-24'"""

HOST_HITS = """
WITH daily AS (SELECT host, event_time::DATE AS day, count(*) AS hits FROM web_events WHERE host NOT NULL GROUP BY ALL),
weeks AS (
    SELECT host, unnest(generate_series(DATE '2023-01-25', DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT host FROM daily WHERE day <= DATE '2023-01-24'))
SELECT w.host, date, coalesce(p.hits, 0) AS last_week_hits, coalesce(d.hits, 0) AS actual_hits
FROM weeks w
LEFT JOIN daily p ON p.host = w.host AND p.day = date - 7 LEFT JOIN daily d ON d.host = w.host AND d.day = date"""

HOME_WINS = f"""
WITH {HEADERS}
SELECT game_id, home_team_wins = 1 AS home_won FROM headers WHERE season = 2022 AND home_team_wins IN (0, 1)"""

PLAYER_AVERAGES = f"""
WITH {lines("game_id, player_id")}
SELECT player_id, count(*) AS num_games, avg(pts) AS avg_pts, avg(reb) AS avg_reb, avg(ast) AS avg_ast,
       avg(stl) AS avg_stl, avg(blk) AS avg_blk
FROM lines WHERE COLUMNS(['pts', 'reb', 'ast', 'stl', 'blk']) IS NOT NULL GROUP BY player_id"""
