"""Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) over arrays, in built-in functions.

Of the k-grams inside each window of tokens, the one with the smallest hash is a fingerprint. Equal windows choose the
same k-gram at the same offset, so any two sequences that share a whole window share a fingerprint inside it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    explode,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)


def start_positions(tokens: Column, length: Column | int) -> Column:
    """The positions, from 1, at which ``length`` consecutive tokens begin; null if there are too few."""
    last = size(tokens) - length + 1
    return when(last > 0, sequence(lit(1), last))


def gram_hashes(tokens: Column, gram: Column | int) -> Column:
    """The hash of each ``gram`` consecutive tokens, in order; null if there are too few."""
    return transform(
        start_positions(tokens, gram),
        lambda start: xxhash64(F.slice(tokens, start, gram)),
    )


def explode_fingerprints(
    rows: DataFrame, tokens: str, gram: Column | int, window: Column | int
) -> DataFrame:
    """Repeat each row for every ``fingerprint`` of its array ``tokens``, with the k-gram's ``position`` from 1.

    Among equal hashes in a window of ``window`` tokens the leftmost is chosen. A position appears once.
    """
    grams = col("_grams")
    start = col("_start")
    width = window - gram + 1
    in_window = F.slice(grams, start, width)
    minima = (
        rows.withColumn("_grams", gram_hashes(col(tokens), gram))
        .withColumn("_start", explode(start_positions(grams, width)))
        .withColumn("fingerprint", array_min(in_window))
        .withColumn(
            "position",
            (start + array_position(in_window, col("fingerprint")) - 1).cast("int"),
        )
    )
    has_just_entered = col("position") == start + width - 1
    last_minimum_has_left = get(grams, start - 2) <= col("fingerprint")
    return minima.filter((start == 1) | last_minimum_has_left | has_just_entered).drop(
        "_grams", "_start"
    )
