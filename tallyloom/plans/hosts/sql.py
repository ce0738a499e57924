"""DuckDB reference SQL for the host queries, computed at daily grain."""

_DAILY_CTE = """
daily AS (
    SELECT event_time::DATE AS date, date_trunc('month', event_time)::DATE AS month, host, count(*) AS hits,
           count(DISTINCT user_id) AS visitors, count(*) FILTER (loaded_at > event_time + INTERVAL 24 HOUR) AS late
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)"""

_ARRAYS = "list(hits::FLOAT ORDER BY date) AS hit_array, list(visitors::FLOAT ORDER BY date) AS unique_visitors"

_LATEST_EVENT_DAY = "(SELECT max(date) FROM daily d WHERE d.month = m.month)"


def _calendar_cte(last_day: str, predicate: str = "true") -> str:
    """Build the ``daily`` and ``calendar`` CTEs; ``calendar`` zero-fills each host's month up to ``last_day``."""
    return f"""{_DAILY_CTE},
    calendar AS (
        SELECT month, host, date, coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS visitors,
               coalesce(late, 0) AS late
        FROM (SELECT month, host, unnest(generate_series(month, {last_day}, INTERVAL 1 DAY))::DATE AS date
              FROM (SELECT DISTINCT month, host FROM daily WHERE {predicate}) m)
        LEFT JOIN daily USING (month, host, date))"""


def monthly_arrays_sql(day: str) -> str:
    """Build the query for the monthly arrays as of ``day``."""
    calendar = _calendar_cte(
        f"least(last_day(month), DATE '{day}')", f"date <= DATE '{day}'"
    )
    return f"WITH {calendar} SELECT month, host, {_ARRAYS} FROM calendar GROUP BY ALL"


DAILY_METRICS = f"WITH {_DAILY_CTE} SELECT date, host, hits AS daily_hits, visitors AS daily_unique_visitors FROM daily"

LISTS_BACKFILL = f"""
WITH {_DAILY_CTE}
SELECT host, list(daily.date ORDER BY daily.date) AS host_activity_datelist, d::DATE AS date
FROM daily JOIN generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY) s(d)
    ON daily.date BETWEEN DATE '2023-01-01' AND d
GROUP BY host, d"""

LISTS_SNAPSHOT = (
    f"SELECT * FROM ({LISTS_BACKFILL}) WHERE date = DATE '2023-01-31' ORDER BY host"
)

ARRAYS_BACKFILL = f"WITH {_calendar_cte(_LATEST_EVENT_DAY)} SELECT month, host, {_ARRAYS} FROM calendar GROUP BY ALL"

ARRAYS_OF_WHOLE_MONTHS = f"WITH {_calendar_cte('last_day(month)')} SELECT month, host, {_ARRAYS} FROM calendar GROUP BY ALL"

ARRAYS_UPSERT = monthly_arrays_sql("2023-02-01")

ARRAYS_LATE_REPAIR = f"""
WITH {_calendar_cte("last_day(month)")}
SELECT month, host, if(sum(late) = sum(hits), 'insert', 'update') AS action, sum(late)::BIGINT AS late_hits, {_ARRAYS}
FROM calendar GROUP BY month, host HAVING sum(late) > 0"""

ARRAYS_DAILY_TOTALS = f"""
WITH {_calendar_cte(_LATEST_EVENT_DAY)}
SELECT date, sum(c.hits)::BIGINT AS hits, sum(visitors)::BIGINT AS host_visitors,
       count(*) FILTER (c.hits > 0) AS active_hosts,
       (sum(sum(c.hits)) OVER (PARTITION BY month ORDER BY date))::BIGINT AS month_to_date_hits
FROM calendar c GROUP BY month, date"""

ACTIVITY_STREAKS = f"""
WITH {_DAILY_CTE},
runs AS (
    SELECT host, min(date) AS lo, max(date) AS hi, count(*)::INT AS days
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY host ORDER BY date))::INT AS run FROM daily)
    GROUP BY host, run)
SELECT host, min(lo) AS first_day, max(hi) AS last_day, sum(days)::INT AS active_days, max(days) AS longest_streak,
       first(lo ORDER BY days DESC, lo) AS streak_start, coalesce(max(gap), 0)::INT AS longest_gap
FROM (SELECT *, lo - lag(hi) OVER (PARTITION BY host ORDER BY lo) - 1 AS gap FROM runs) GROUP BY host"""

TRAFFIC_SPIKES = f"""
WITH {_DAILY_CTE}
SELECT d.host, d.date, d.hits, coalesce(sum(e.hits) FILTER (e.date >= d.date - 7), 0) / 7 AS baseline
FROM daily d JOIN daily e ON e.host = d.host AND e.date < d.date
GROUP BY d.host, d.date, d.hits HAVING d.hits >= 20 AND d.hits > 3 * baseline AND min(e.date) <= d.date - 7"""
