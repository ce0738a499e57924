"""Deduplicate and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from tallyloom.operators.partitioning import flag_possible_duplicates


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column] = (),
    in_place: bool = False,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties on the non-key columns (descending, nulls last).

    This is a total order, so the result is deterministic across runs and partitionings. Spark also ranks within
    each map task, so a key shuffles at most one row per task regardless of how many duplicates it has.

    With ``in_place``, possible duplicate keys are detected first, and all other rows skip the shuffle. This helps
    when rows are wide, duplicates are rare and the next step does not need the data partitioned by key.
    """
    if in_place:
        flagged = flag_possible_duplicates(df, key)
        unique, candidates = (
            flagged.filter(cond).drop("_may_repeat")
            for cond in ("NOT _may_repeat", "_may_repeat")
        )
        return unique.unionByName(deduplicate_by_key(candidates, key, order_by))
    sort_cols = [
        *order_by,
        *(desc_nulls_last(column) for column in df.columns if column not in key),
    ]
    if not sort_cols:
        return df.distinct()
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def upsert_by_key(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all ``updates`` plus the ``target`` rows with no matching key. Keys must not contain nulls."""
    return updates.select(target.columns).unionByName(
        target.join(updates.select(*key), list(key), "left_anti")
    )
