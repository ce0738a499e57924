"""Primary key, domain and foreign key checks, run by jobs because Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyloom.operators.partitioning import flag_possible_duplicates
from tallyloom.sources.scratch import materialize

MAX_ERROR_EXAMPLES = 3


class ValidationError(ValueError):
    """Raised when rows violate a key or domain constraint of the target table."""


def require_valid(
    df: DataFrame,
    table_name: str,
    key_cols: Sequence[str],
    domains: Mapping[str, Sequence],
) -> None:
    """Raise ``ValidationError`` unless the key is unique and non-null and all ``domains`` columns hold allowed values.

    The first pass shuffles only 8-byte key hashes. Full keys are compared where hashes are duplicated.
    """
    out_of_domain = [~col(column).isin(*allowed) for column, allowed in domains.items()]
    is_invalid = reduce(or_, out_of_domain, _any_null([*key_cols, *domains]))

    def find_violations(rows: DataFrame, *cols: str) -> DataFrame:
        groups = rows.groupBy(*cols).agg(
            count("*").alias("copies"), bool_or(is_invalid).alias("forbidden_value")
        )
        return groups.filter("copies > 1 OR forbidden_value")

    hashed = df.withColumn("_hash", xxhash64(*key_cols))
    flagged = find_violations(hashed, "_hash")
    if flagged.isEmpty():
        return
    examples = find_violations(
        hashed.join(materialize(flagged), "_hash", "left_semi"), *key_cols
    ).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ValidationError(
            f"invalid rows for {table_name}, such as {[row.asDict() for row in examples]}"
        )


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count``, ``distinct_rows`` and ``has_null``.

    Key hashes are counted eagerly. Only rows that may violate the constraint are then shuffled and compared in full.
    """
    return (
        flag_possible_duplicates(df, key_cols)
        .filter(col("_may_repeat") | _any_null(key_cols))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .withColumn("has_null", _any_null(key_cols))
        .filter("row_count > 1 OR has_null")
    )


def find_domain_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return non-null values that fail their column's rule, as ``column_name``, ``bad_value`` and ``row_count``."""
    checks = [
        struct(
            lit(column).alias("column_name"),
            when(~is_valid, col(column).cast("string")).alias("bad_value"),
        )
        for column, is_valid in rules.items()
    ]
    return (
        df.select(inline(array(*checks)))
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def find_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null ``foreign_key`` values that are missing from ``parent_df``, as ``value`` and ``row_count``.

    Values are aggregated before the join, so a hot key contributes only one row. An outer join is used because Spark
    would push an anti join down below the aggregation.
    """
    value_counts = df.groupBy(col(foreign_key).alias("value")).agg(
        count("*").alias("row_count")
    )
    parent_values = parent_df.select(col(parent_key).alias("_known")).distinct()
    joined = value_counts.join(parent_values, col("value") == col("_known"), "left")
    return joined.filter("value IS NOT NULL AND _known IS NULL").drop("_known")


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (isnull(column) for column in columns))
