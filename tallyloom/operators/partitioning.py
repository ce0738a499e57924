"""Partitioning and skew helpers for cases that Spark cannot optimise automatically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyloom.sources.scratch import materialize

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Maximum number of 64-bit words in the duplicate-key bitmap.
BITMAP_WORDS = 1 << 19


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode if unset."""
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def spread(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``key_cols`` into the full shuffle partition count, ahead of a step that multiplies rows.

    Adaptive query execution would otherwise coalesce partitions based on the step's input size, not its output size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key_cols)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame that was just grouped by the join key, before joining it to a possibly skewed side.

    Spark only splits a skewed join if both sides come directly from a shuffle, so the existing partitioning must be
    discarded. This costs an extra shuffle of the small side but distributes a hot key across many tasks.
    """
    return df.hint("rebalance")


def split_groups(
    df: DataFrame, group_cols: Sequence[str], is_outlier: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and outlier groups (None if there are none) by the aggregate predicate ``is_outlier``.

    Eagerly runs a small aggregation so that callers can assume a bound for most groups and handle the rest separately.
    """
    outlier_keys = (
        df.groupBy(*group_cols)
        .agg(is_outlier.alias("_unusual"))
        .filter("_unusual")
        .select(*group_cols)
    )
    if outlier_keys.isEmpty():
        return df, None
    outlier_keys = materialize(outlier_keys)
    return df.join(outlier_keys, list(group_cols), "left_anti"), df.join(
        outlier_keys, list(group_cols), "left_semi"
    )


def flag_possible_duplicates(
    df: DataFrame, key_cols: Sequence[str], num_words: int = BITMAP_WORDS
) -> DataFrame:
    """Add a ``_may_repeat`` flag, which is false only for unique keys, without shuffling the full rows.

    Eagerly counts 8-byte key hashes and records the duplicates in a bitmap of at most ``num_words`` rows, which bounds
    the broadcast size. A unique key that maps to the same bit as a duplicate is flagged as a false positive.
    """

    def word_index(key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 6), num_words)

    def bit_index(key_hash: Column) -> Column:
        return key_hash.bitwiseAND(63).cast("int")

    row_hash = xxhash64(*key_cols)
    group_hash = col("_hash")
    duplicate_hashes = df.groupBy(row_hash.alias("_hash")).count().filter("count > 1")
    bits = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index(group_hash))
    )
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index(group_hash).alias("_word")).agg(
            bits.alias("_bits")
        )
    )
    joined = df.join(broadcast(bitmap), word_index(row_hash) == col("_word"), "left")
    is_bit_set = bit_get(coalesce("_bits", lit(0)), bit_index(row_hash)) == 1
    return joined.withColumn("_may_repeat", is_bit_set).drop(*bitmap.columns)
