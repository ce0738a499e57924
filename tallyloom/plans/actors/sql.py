"""DuckDB reference SQL for the actor queries, computed year by year."""

_QUALITY_CLASS_CASE = "CASE WHEN {0} > 8 THEN 'star' WHEN {0} > 7 THEN 'good' WHEN {0} > 6 THEN 'average' ELSE 'bad' END"


def states(through: int, name: str = "states", credits: str = "actor_films") -> str:
    """Build CTEs for each actor's yearly state (``name``) and ranges of unchanged state (``<name>_runs``)."""
    return f"""
    {name}_years AS (
        SELECT actorid, film_year, max(actor) AS actor, {_QUALITY_CLASS_CASE.format("avg(rating::DOUBLE)")} AS quality_class
        FROM {credits} WHERE film_year BETWEEN 1970 AND {through} GROUP BY ALL),
    {name} AS (
        SELECT arg_max(actor, film_year) FILTER (actor IS NOT NULL) AS actor, actorid, y::INT AS current_year,
               max(film_year) = y AS is_active, arg_max(quality_class, film_year) AS quality_class
        FROM {name}_years JOIN range(1970, {through} + 1) r(y) ON film_year <= y GROUP BY actorid, y),
    {name}_runs AS (
        SELECT arg_max_null(actor, current_year) AS actor, actorid, quality_class, is_active,
               min(current_year) AS start_date, max(current_year) AS end_date
        FROM (SELECT *, current_year - row_number() OVER (
                  PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS run FROM {name})
        GROUP BY actorid, quality_class, is_active, run)"""


def history(through: int) -> str:
    """Build the query for the SCD2 history as of the year ``through``."""
    return (
        f"WITH {states(through)} SELECT *, {through} AS current_year FROM states_runs"
    )


CUMULATIVE_BACKFILL = f"""
WITH {states(2022)}
SELECT s.actor, s.actorid,
       list({{'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}}
            ORDER BY film_year, filmid, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST) AS films,
       current_year, is_active, quality_class
FROM states s JOIN actor_films f ON f.actorid = s.actorid AND film_year BETWEEN 1970 AND current_year
GROUP BY ALL"""

CUMULATIVE_INCREMENT = (
    f"SELECT * FROM ({CUMULATIVE_BACKFILL}) WHERE current_year = 2022"
)

HISTORY_BACKFILL = history(2021)

COLLAPSED_HISTORY_BACKFILL = f"""
WITH {states(2021)}
SELECT actor, actorid, quality_class, is_active, min(s.current_year) AS start_date, max(s.current_year) AS end_date,
       2021 AS current_year
FROM states s GROUP BY actor, actorid, quality_class, is_active"""

HISTORY_INCREMENT = f"""
WITH {states(2022)}
SELECT r.* REPLACE (if(end_date >= 2021, s.actor, r.actor) AS actor), s.current_year
FROM states_runs r JOIN states s ON s.actorid = r.actorid AND s.current_year = 2022"""

LATE_RESTATEMENT = f"""
WITH {states(2021, "restated")},
{states(2021, "stored", "(FROM actor_films WHERE loaded_at < TIMESTAMP '2022-01-01')")},
gained AS (SELECT * EXCLUDE actor FROM restated_runs EXCEPT SELECT * EXCLUDE actor FROM stored_runs)
SELECT actorid, start_date, if(s.end_date IS NULL, 'insert', 'update') AS action, g.quality_class, g.is_active,
       g.end_date
FROM gained g LEFT JOIN stored_runs s USING (actorid, start_date)
UNION ALL
SELECT actorid, start_date, 'delete', quality_class, is_active, end_date
FROM stored_runs ANTI JOIN restated_runs USING (actorid, start_date)"""

YEARLY_REFRESH = f"""
WITH {states(2022)}
SELECT s.actorid, current_year,
       (SELECT count(*) FROM actor_films f
        WHERE f.actorid = s.actorid AND film_year BETWEEN 1970 AND current_year)::INT AS film_count,
       s.quality_class, s.is_active, start_date, end_date
FROM states s JOIN states_runs r ON r.actorid = s.actorid AND current_year BETWEEN start_date AND end_date
WHERE current_year >= 2019"""

YEARLY_QUALITY = f"""
SELECT actorid, film_year, max(actor) AS actor, count(*) AS film_count, avg(rating::DOUBLE) AS avg_rating,
       {_QUALITY_CLASS_CASE.format("avg_rating")} AS quality_class
FROM actor_films WHERE film_year IS NOT NULL GROUP BY actorid, film_year"""

ROSTER = f"WITH {states(2022)} SELECT actor, actorid, current_year, is_active FROM states ORDER BY actor NULLS LAST"

HISTORY_LOOKUP = f"""
SELECT * FROM ({COLLAPSED_HISTORY_BACKFILL})
WHERE actor = (SELECT actor FROM actor_films WHERE actor IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
ORDER BY start_date"""

CLASS_TRANSITIONS = f"""
WITH {states(2022)},
moves AS (
    SELECT s.current_year, coalesce(p.quality_class, 'none') AS from_class,
           coalesce(p.is_active, false) AS from_active, s.quality_class AS to_class, s.is_active AS to_active,
           count(*) AS actors
    FROM states s LEFT JOIN states p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1 GROUP BY ALL)
SELECT *, actors / sum(actors) OVER (PARTITION BY current_year, from_class, from_active) AS share FROM moves"""

CAST_STANDING = f"""
WITH {states(2022)}
SELECT filmid, film_year, count(*) AS cast_size,
       count(*) FILTER (quality_class = 'star') AS star, count(*) FILTER (quality_class = 'good') AS good,
       count(*) FILTER (quality_class = 'average') AS average, count(*) FILTER (quality_class = 'bad') AS bad,
       count(*) FILTER (s.actorid IS NULL) AS newcomers, count(*) FILTER (NOT is_active) AS comebacks
FROM (SELECT DISTINCT filmid, film_year, actorid FROM actor_films WHERE film_year BETWEEN 1970 AND 2022) c
LEFT JOIN states s ON s.actorid = c.actorid AND current_year = film_year - 1
GROUP BY ALL"""

OVERLAP_AUDIT = f"""
WITH {states(2021)},
ranges AS (
    SELECT actorid, min(current_year) AS lo, max(current_year) AS hi
    FROM states GROUP BY actorid, quality_class, is_active)
SELECT a.actorid, a.lo AS first_start, a.hi AS first_end, b.lo AS second_start, b.hi AS second_end,
       least(a.hi, b.hi) - b.lo + 1 AS overlap_years
FROM ranges a JOIN ranges b ON a.actorid = b.actorid AND a.lo < b.lo AND b.lo <= a.hi"""
