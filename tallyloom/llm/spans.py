"""Runs within sorted arrays, in built-in functions and linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, zip_with

BinaryColumnFunc = Callable[[Column, Column], Column]


def merge_runs(
    items: Column, continues: BinaryColumnFunc, merged: BinaryColumnFunc
) -> Column:
    """One ``merged(first, last)`` for each maximal run of ``items`` in which ``continues(previous, next)`` holds."""

    def breaks(previous: Column, following: Column) -> Column:
        return ~coalesce(continues(previous, following), lit(False))

    firsts = F.filter(items, lambda item, index: breaks(get(items, index - 1), item))
    lasts = F.filter(items, lambda item, index: breaks(item, get(items, index + 1)))
    return zip_with(firsts, lasts, merged)
