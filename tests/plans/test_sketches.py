"""Check the accuracy of sketch estimates against exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tallyloom.plans.games.sql import JOINED
from tallyloom.plans.sketches import queries
from tests.support.compare import run_sql

pytestmark = pytest.mark.parametrize(
    "sources", ["large", "odd", "empty"], indirect=True
)


def index_by_key(rows, num_key_columns=2):
    rows_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_monthly_visitors(spark, sources):
    sql = """
        SELECT date_trunc('month', event_time)::DATE, host, count(*), count(DISTINCT user_id)
        FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    actual = index_by_key(queries.monthly_visitors(spark, sources).collect())
    exact = index_by_key(run_sql(sources, sql).fetchall())
    assert actual == {
        key: (hits, pytest.approx(visitors, rel=0.05, abs=1))
        for key, (hits, visitors) in exact.items()
    }


def test_rolling_visitors(spark, sources):
    sql = """
        WITH visits AS (SELECT DISTINCT host, event_time::DATE AS day, user_id FROM web_events WHERE user_id NOT NULL)
        SELECT d.host, d.day, count(DISTINCT user_id) FILTER (v.day > d.day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT host, day FROM visits) d
        JOIN visits v ON v.host = d.host AND v.day BETWEEN d.day - 30 AND d.day GROUP BY ALL"""
    actual = index_by_key(queries.rolling_visitors(spark, sources).collect())
    exact = index_by_key(run_sql(sources, sql).fetchall())
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=1) for key, counts in exact.items()
    }


def test_audience_overlap(spark, sources):
    sql = """
        SELECT host, list(DISTINCT user_id) FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL
        GROUP BY host ORDER BY count(*) DESC, host LIMIT 20"""
    users = {host: set(ids) for host, ids in run_sql(sources, sql).fetchall()}
    exact = {
        (a, b): (len(users[a] | users[b]), len(users[a] & users[b]))
        for a, b in combinations(sorted(users), 2)
    }
    actual = index_by_key(queries.audience_overlap(spark, sources).collect())
    assert actual == {
        pair: pytest.approx(sizes, abs=0.04 * sizes[0]) for pair, sizes in exact.items()
    }


def test_points_quantiles(spark, sources):
    sql = f"""
        WITH {JOINED} SELECT season, team_id, list(pts ORDER BY pts) FROM joined
        WHERE season IS NOT NULL AND pts IS NOT NULL GROUP BY ALL"""
    actual = index_by_key(queries.points_quantiles(spark, sources).collect())
    exact = index_by_key(run_sql(sources, sql).fetchall())
    assert actual.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, *estimates = actual[key]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * count + 1
            assert (
                estimate in values
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters(spark, sources):
    sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT (SELECT user_id::VARCHAR AS user_id, device_id::VARCHAR AS device_id, host FROM web_events) ON *)
        GROUP BY ALL"""
    [(total,)] = run_sql(sources, "SELECT count(*) FROM web_events").fetchall()
    actual = index_by_key(queries.heavy_keys(spark, sources).collect())
    exact = index_by_key(run_sql(sources, sql).fetchall())
    assert {
        key for key, (count,) in exact.items() if count >= 0.005 * total
    } <= actual.keys()
    for key, estimate in actual.items():
        assert exact[key][0] >= 0.004 * total and estimate == pytest.approx(
            exact[key], abs=0.001 * total
        )
