import pytest

from tallyloom.streaming import queries, sql
from tests.support.compare import assert_matches_sql

EXPECTED = {
    queries.host_daily_metrics: sql.HOST_DAILY_METRICS,
    queries.host_month_arrays: sql.HOST_MONTH_ARRAYS,
    queries.user_device_days: sql.USER_DEVICE_DAYS,
    queries.user_date_lists: sql.USER_DATE_LISTS,
    queries.user_sessions: sql.USER_SESSIONS,
    queries.actor_history: sql.ACTOR_HISTORY,
    queries.game_fact: sql.GAME_FACT,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_final_table_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])
