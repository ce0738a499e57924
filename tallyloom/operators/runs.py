"""Runs of consecutive equal values (gaps and islands) in sequences that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, max_by, min_by

from tallyloom.sources.scratch import checkpoint


def find_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    chunk_id: Column,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per key and maximal run of rows with the same non-null ``value_col``, ordered by ``order_cols``.

    ``run`` numbers each key's runs from 1, and ``is_last`` flags the final one. ``length`` is the run's row count,
    ``measures`` are summed over the run, and ``first`` and ``last`` are the bounds of the leading order column.

    To avoid processing a whole key in one task, each sequence is split by ``chunk_id``, which must be non-decreasing
    in the sort order. Runs are found independently within each chunk. One summary row per chunk then determines the
    chunk's run offset and whether its first run continues the previous chunk's last run.
    """
    to_sum = {"length": lit(1), **(measures or {})}
    chunk_key = [*key_cols, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_key).orderBy(*order_cols)
    partial_runs = checkpoint(
        df.withColumn("_chunk", chunk_id)
        .withColumn(
            "_opens", ~lag(value_col).over(chunk_window).eqNullSafe(col(value_col))
        )
        .withColumn(
            "_piece",
            count_if("_opens").over(
                chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*chunk_key, "_piece", value_col)
        .agg(
            F.min(order_cols[0]).alias("first"),
            F.max(order_cols[0]).alias("last"),
            *(F.sum(column).alias(name) for name, column in to_sum.items()),
        )
    )

    key_window = Window.partitionBy(*key_cols).orderBy("_chunk")
    continues_run = lag("_tail").over(key_window).eqNullSafe(col("_head"))
    offsets = (
        partial_runs.groupBy(*chunk_key)
        .agg(
            count("*").alias("_pieces"),
            min_by(value_col, "_piece").alias("_head"),
            max_by(value_col, "_piece").alias("_tail"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_run.cast("int"))
        .select(
            *chunk_key,
            (F.sum("_new_runs").over(key_window) - col("_pieces")).alias("_offset"),
            F.sum("_new_runs").over(Window.partitionBy(*key_cols)).alias("_runs"),
        )
    )
    run_number = col("_offset") + col("_piece")
    return (
        partial_runs.join(offsets, chunk_key)
        .groupBy(
            *key_cols,
            run_number.alias("run"),
            value_col,
            (run_number == col("_runs")).alias("is_last"),
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in to_sum),
        )
    )
