"""Activity bitmasks: 32 consecutive days encoded in the low 32 bits of a BIGINT.

The most significant bit represents the latest date in the window. A day's *offset* is the number of days before that
date, so offset 0 is the leftmost bit and offset 31 the rightmost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    date_diff,
    lit,
    lpad,
    when,
)

BITMASK_DAYS = 32


def day_bit(day: Column, leading_bit_date: Column) -> Column:
    """Return a bitmask with only the bit for ``day`` set, or 0 if the day is outside the window."""
    offset = date_diff(leading_bit_date, day)
    bit = call_function("shiftleft", lit(1).cast("bigint"), BITMASK_DAYS - 1 - offset)
    return when(offset.between(0, BITMASK_DAYS - 1), bit).otherwise(0)


def dates_to_bitmask(dates: Column, leading_bit_date: Column) -> Column:
    """Encode an array of dates as a bitmask."""
    return aggregate(
        dates,
        lit(0).cast("bigint"),
        lambda word, day: word.bitwiseOR(day_bit(day, leading_bit_date)),
    )


def active_days(word: Column, offsets: range = range(BITMASK_DAYS)) -> Column:
    """Count the set bits at the given day offsets."""
    mask = sum(1 << (BITMASK_DAYS - 1 - offset) for offset in offsets)
    return bit_count(word.bitwiseAND(mask))


def digits(word: Column) -> Column:
    """Format the bitmask as a 32-digit binary string, latest day first."""
    return lpad(F.bin(word), BITMASK_DAYS, "0")
