"""DuckDB reference queries that compute each streaming job's final table from the complete sources."""

from tallyloom.plans.actors.sql import states
from tallyloom.plans.games.sql import FACT
from tallyloom.plans.hosts.sql import ARRAYS_OF_WHOLE_MONTHS, DAILY_METRICS
from tallyloom.plans.users.sql import USER_BROWSER_DAYS_CTE

HOST_DAILY_METRICS = DAILY_METRICS

HOST_MONTH_ARRAYS = ARRAYS_OF_WHOLE_MONTHS

USER_DEVICE_DAYS = f"WITH {USER_BROWSER_DAYS_CTE} SELECT user_id, browser_type, day AS event_time FROM pair_days"

USER_DATE_LISTS = f"""
WITH {USER_BROWSER_DAYS_CTE}
SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist, max(day) AS last_active,
       count_if(unbroken)::INT AS current_streak
FROM (SELECT *, max(day) OVER newest_first - day + 1 = row_number() OVER newest_first AS unbroken FROM pair_days
      WINDOW newest_first AS (PARTITION BY user_id, browser_type ORDER BY day DESC))
GROUP BY user_id, browser_type"""

USER_SESSIONS = """
WITH moments AS (
    SELECT user_id, host, event_time, count(*) AS n,
           event_time > lag(event_time) OVER (PARTITION BY user_id, host ORDER BY event_time)
               + INTERVAL 30 MINUTE AS opens
    FROM web_events WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, host, min(event_time) AS session_start, max(event_time) AS session_end, sum(n)::BIGINT AS hits
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, host ORDER BY event_time) AS visit FROM moments)
GROUP BY user_id, host, visit"""

ACTOR_HISTORY = f"WITH {states(2022)} SELECT * EXCLUDE actor FROM states_runs"

GAME_FACT = FACT
