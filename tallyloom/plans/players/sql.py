"""DuckDB reference SQL for the player queries, computing the expected results season by season."""

_ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_number")
_DEDUP_ORDER = ", ".join(
    f"{column} DESC NULLS LAST" for column in ("pts", *_ATTRIBUTES, "gp", "reb", "ast")
)
_LATEST_ATTRIBUTES = ", ".join(
    f"arg_max({c}, season) FILTER ({c} IS NOT NULL) AS {c}" for c in _ATTRIBUTES
)

_PLAYERS_CTE = f"""
counted AS (
    SELECT *, CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' ELSE 'bad' END AS scoring_class
    FROM player_seasons WHERE season BETWEEN 1996 AND 2023
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY {_DEDUP_ORDER}) = 1),
players AS (
    SELECT player_name, {_LATEST_ATTRIBUTES},
           list({{'season': season, 'gp': gp, 'pts': pts, 'reb': reb, 'ast': ast}} ORDER BY season) AS season_stats,
           arg_max(scoring_class, season) AS scoring_class, (y - max(season))::INT AS year_since_last_season,
           y::INT AS current_season, max(season) = y AS is_active
    FROM counted JOIN range(1996, 2024) r(y) ON season <= y GROUP BY player_name, y)"""


def _runs(
    tracked_columns: str, through: int, start_column: str, end_column: str
) -> str:
    return f"""
    WITH {_PLAYERS_CTE}
    SELECT player_name, {tracked_columns}, min(current_season) AS {start_column}, max(current_season) AS {end_column}
    FROM (SELECT *, current_season - row_number() OVER (
              PARTITION BY player_name, {tracked_columns} ORDER BY current_season) AS run
          FROM players WHERE current_season <= {through})
    GROUP BY player_name, {tracked_columns}, run"""


def history_sql(through: int) -> str:
    """Return the SQL for the SCD Type 2 history as of season ``through``."""
    ranges_sql = _runs(
        "scoring_class, is_active", through, "start_season", "end_season"
    )
    return f"SELECT *, {through} AS current_season FROM ({ranges_sql})"


CUMULATIVE_BACKFILL = f"WITH {_PLAYERS_CTE} SELECT * FROM players"

CUMULATIVE_INCREMENT = f"{CUMULATIVE_BACKFILL} WHERE current_season = 2023"

HISTORY_BACKFILL = history_sql(2021)

HISTORY_INCREMENT = history_sql(2022)

SCORING_STREAKS = _runs("scoring_class", 2023, "start_date", "end_date")

STATUS_CHANGES = f"""
WITH {_PLAYERS_CTE}
SELECT s.player_name, s.current_season,
       CASE WHEN p.is_active IS NULL THEN 'new' WHEN p.is_active AND s.is_active THEN 'continued'
            WHEN p.is_active THEN 'retired' WHEN s.is_active THEN 'returned' ELSE 'stayed_retired' END AS status,
       len(s.season_stats)::INT AS seasons_played,
       CASE WHEN status = 'returned' THEN p.year_since_last_season END AS seasons_away
FROM players s LEFT JOIN players p ON p.player_name = s.player_name AND p.current_season = s.current_season - 1"""

UNNEST_SEASONS = f"""
WITH {_PLAYERS_CTE}
SELECT current_season, player_name, season, gp, pts, reb, ast
FROM counted JOIN (VALUES (2001), (2023)) v(current_season) ON season <= current_season"""

CAREER_GROWTH = f"""
SELECT current_season, player_name,
       arg_max_null(pts, season)::DOUBLE / if(arg_min_null(pts, season) = 0, 1, arg_min_null(pts, season)) AS growth
FROM ({UNNEST_SEASONS}) GROUP BY current_season, player_name ORDER BY current_season, growth DESC NULLS FIRST"""

SEASON_COVERAGE = """
WITH debuts AS (SELECT min(season) AS season FROM player_seasons GROUP BY player_name),
series AS (SELECT range::INT AS season FROM range(1996, 2023) UNION SELECT season FROM player_seasons)
SELECT season,
       (SELECT count(*) FROM player_seasons p WHERE p.season = s.season) AS source_rows,
       (SELECT count(DISTINCT player_name) FROM player_seasons p WHERE p.season = s.season) AS players,
       (SELECT count(*) FROM debuts d WHERE d.season = s.season) AS debuts,
       (SELECT min(season) FROM player_seasons) AS first_season
FROM series s"""

YEARLY_REFRESH = f"""
WITH {_PLAYERS_CTE}
SELECT player_name, p.current_season, season_stats, p.scoring_class, year_since_last_season, p.is_active,
       start_season, end_season
FROM players p JOIN ({history_sql(2023)}) USING (player_name)
WHERE p.current_season >= 2021 AND p.current_season BETWEEN start_season AND end_season"""
