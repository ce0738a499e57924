import pytest

from tallyloom.operators.quality import find_key_violations
from tallyloom.plans.audits import queries, sql
from tests.support.compare import assert_matches_sql, assert_rows

EXPECTED = {
    queries.key_violations: sql.KEY_VIOLATIONS,
    queries.domain_violations: sql.DOMAIN_VIOLATIONS,
    queries.orphan_ids: sql.ORPHAN_IDS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, sources, query):
    assert_matches_sql(query(spark, sources), sources, EXPECTED[query])


def test_keys_are_compared_by_value_on_hash_collision(spark):
    # Spark's hash functions skip nulls, so the first two keys collide.
    rows = [
        (1, None, "a"),
        (None, 1, "a"),
        (None, 2, "a"),
        (3, 3, "a"),
        (3, 3, "a"),
        (3, 3, None),
        (4, 4, "a"),
    ]
    violations = find_key_violations(
        spark.createDataFrame(rows, "x INT, y INT, note STRING"), ["x", "y"]
    )
    assert_rows(
        violations,
        [
            (1, None, 1, 1, True),
            (None, 1, 1, 1, True),
            (None, 2, 1, 1, True),
            (3, 3, 3, 2, False),
        ],
    )
