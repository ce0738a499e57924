"""Threshold-based classification of numeric measures."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Allowed values for a quality or scoring class, from best to worst.
QUALITY_CLASSES = ("star", "good", "average", "bad")


def classify_by_threshold(
    value: Column, thresholds: Mapping[str, float], default: str = QUALITY_CLASSES[-1]
) -> Column:
    """Return the class with the highest threshold ``value`` exceeds, or ``default`` if it exceeds none or is null."""
    label = lit(default)
    for name in sorted(thresholds, key=thresholds.get):
        label = when(value > thresholds[name], name).otherwise(label)
    return label
