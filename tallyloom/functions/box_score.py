"""Parse the free-text columns of a box-score row."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when

# Maps each absence reason to its code in the comment column.
ABSENCE_CODES = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

# Minutes and seconds, each with an optional fraction. Unlike $, \z rejects a trailing newline.
PLAYING_TIME_PATTERN = r"\A[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?\z"


def has_absence_code(comment: Column, code: str) -> Column:
    """Check whether the comment contains the absence code (case-sensitive); false for a null comment."""
    return coalesce(comment.contains(code), lit(False))


def has_any_absence_code(comment: Column) -> Column:
    """Check whether the comment contains any absence code; null for a null comment."""
    return comment.rlike("|".join(ABSENCE_CODES.values()))


def is_playing_time(text: Column) -> Column:
    """Check whether the text is a valid playing time, such as ``34:07``."""
    return text.rlike(PLAYING_TIME_PATTERN)


def clock_minutes(text: Column) -> Column:
    """Parse a playing time into minutes as a DOUBLE; null if the text is malformed."""
    minutes, seconds = (
        substring_index(text, ":", side).cast("double") for side in (1, -1)
    )
    return when(is_playing_time(text), minutes + seconds / 60)
