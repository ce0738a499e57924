"""Compact JSON serialization for property bags and key values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    struct,
    to_json,
)


def json_object(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, preserving column order and null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def integer_json_object(*columns: str) -> Column:
    """Serialize integer columns like ``json_object``. Integers need no escaping, so this can run in Spark codegen."""
    parts = []
    for column in columns:
        parts += [
            lit(f'{"," if parts else "{"}"{column}":'),
            coalesce(col(column).cast("string"), lit("null")),
        ]
    return concat(*parts, lit("}"))


def json_array(*columns: Column | str) -> Column:
    """Serialize mixed-type columns as a JSON array. Spark arrays are homogeneous, so each is encoded separately."""
    encoded = [to_json(array(column)) for column in columns]
    elements = [text.substr(lit(2), length(text) - 2) for text in encoded]
    return concat(lit("["), concat_ws(",", *elements), lit("]"))
