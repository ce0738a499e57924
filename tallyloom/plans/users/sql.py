"""DuckDB reference SQL for the user queries, computed at daily grain."""

USER_BROWSER_DAYS_CTE = """
pair_days AS (
    SELECT user_id::VARCHAR AS user_id, browser_type, event_time::DATE AS day,
           bool_and(loaded_at > event_time + INTERVAL 24 HOUR) AS missed
    FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND browser_type IS NOT NULL GROUP BY ALL)"""

_USER_DAYS_CTE = """
user_days AS (
    SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
cohorts AS (SELECT user_id, min(day) AS cohort_date FROM user_days GROUP BY ALL)"""

_CUMULATIVE_DAYS_JOIN = """
pair_days JOIN generate_series(DATE '2023-01-21', DATE '2023-02-01', INTERVAL 1 DAY) s(d)
    ON day BETWEEN DATE '2023-01-21' AND d
GROUP BY user_id, browser_type, d"""


def _bits(first_day: str) -> str:
    return f"""
    WITH {USER_BROWSER_DAYS_CTE}
    SELECT user_id, browser_type, (sum(1::BIGINT << (32 - age)) % 4294967296)::BIGINT AS datelist_int,
           lpad(bin(datelist_int), 32, '0') AS days_active, bool_or(age >= 1) AS dim_is_monthly_active,
           bool_or(age BETWEEN 1 AND 7) AS dim_is_weekly_active
    FROM (SELECT *, DATE '2023-01-31' - day AS age FROM pair_days WHERE day >= DATE '{first_day}')
    WHERE age >= 0 GROUP BY user_id, browser_type"""


DEVICE_DAYS = f"WITH {USER_BROWSER_DAYS_CTE} SELECT user_id, browser_type, day AS event_time, 1 AS row_num FROM pair_days"

FIRST_SEEN = f"WITH {USER_BROWSER_DAYS_CTE} SELECT user_id, browser_type, min(day) AS first_seen FROM pair_days GROUP BY ALL"

LISTS_BACKFILL = f"""
WITH {USER_BROWSER_DAYS_CTE}
SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist, d::DATE AS date FROM {_CUMULATIVE_DAYS_JOIN}"""

LISTS_INCREMENT = f"SELECT * FROM ({LISTS_BACKFILL}) WHERE date = DATE '2023-02-01'"

LISTS_LATE_REPAIR = f"""
WITH {USER_BROWSER_DAYS_CTE}
SELECT user_id, browser_type, d::DATE AS date, if(bool_and(missed), 'insert', 'update') AS action,
       (count(*) FILTER (missed))::INT AS added_days, list(day ORDER BY day) AS device_activity_datelist
FROM {_CUMULATIVE_DAYS_JOIN} HAVING bool_or(missed)"""

ACTIVITY_BITS = _bits("2023-01-01")

LIST_BITS = _bits("2023-01-21")

ROLLING_BITMASKS = f"""
WITH {_USER_DAYS_CTE}
SELECT user_id, sum(1::BIGINT << (31 - age))::BIGINT AS datelist_int, (count(*) FILTER (age < 7))::INT AS days_7,
       count(*)::INT AS days_32, bool_or(age = 0) AS is_daily_active,
       bool_or(age BETWEEN 7 AND 13) AS was_active_prior_week
FROM (SELECT user_id, DATE '2023-01-31' - day AS age FROM user_days) WHERE age BETWEEN 0 AND 31 GROUP BY user_id"""

GROWTH_ACCOUNTING = f"""
WITH {_USER_DAYS_CTE},
states AS (
    SELECT date, cohort_date = date AS is_new, t.day IS NOT NULL AS today, y.day IS NOT NULL AS yesterday
    FROM (SELECT DISTINCT day AS date FROM user_days) JOIN cohorts c ON cohort_date <= date
    LEFT JOIN user_days t ON t.user_id = c.user_id AND t.day = date
    LEFT JOIN user_days y ON y.user_id = c.user_id AND y.day = date - 1)
SELECT date, count(*) FILTER (is_new) AS new_users, count(*) FILTER (today AND yesterday) AS retained,
       count(*) FILTER (today AND NOT yesterday AND NOT is_new) AS resurrected,
       count(*) FILTER (yesterday AND NOT today) AS churned, count(*) FILTER (NOT yesterday AND NOT today) AS stale
FROM states GROUP BY date"""

RETENTION_COHORTS = f"""
WITH {_USER_DAYS_CTE}
SELECT cohort_date, (day - cohort_date)::INT AS days_since, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM user_days JOIN cohorts USING (user_id)
JOIN (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_date)
GROUP BY cohort_date, day, cohort_size"""

ROLLING_ACTIVE_USERS = f"""
WITH {USER_BROWSER_DAYS_CTE}
SELECT browser_type, d::DATE AS date, count(DISTINCT user_id) FILTER (day = d) AS daily_active,
       count(DISTINCT user_id) FILTER (day > d::DATE - 7) AS weekly_active, count(DISTINCT user_id) AS monthly_active
FROM pair_days JOIN generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY) s(d)
    ON day BETWEEN d::DATE - 30 AND d
GROUP BY browser_type, d"""

DEVICE_DAYS_REFRESH = f"""
WITH {USER_BROWSER_DAYS_CTE}
SELECT user_id, browser_type, day AS event_time, 1 AS row_num,
       nullif(count(*) FILTER (day >= DATE '2023-01-21') OVER so_far, 0)::INT AS listed_days
FROM pair_days WHERE day <= DATE '2023-02-01'
WINDOW so_far AS (PARTITION BY user_id, browser_type ORDER BY day)"""
