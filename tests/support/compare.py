"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyloom.sources.raw import SCHEMAS

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def run_sql(sources: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB against the Parquet tables in the ``sources`` directory."""
    connection = duckdb.default_connection()
    for name in SCHEMAS:
        connection.read_parquet(f"{sources}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def comparable(value):
    """Normalize a value to a hashable form, rounding floats to ignore differences caused by summation order."""
    if isinstance(value, float):
        return f"{value:.11g}"
    if isinstance(value, dict):
        return comparable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(comparable(item) for item in value)
    return value


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that a DataFrame contains exactly the rows of a list or of another DataFrame, in any order."""
    if isinstance(expected, DataFrame):
        expected = expected.select(actual.columns).collect()
    actual_counts = Counter(map(comparable, actual.collect()))
    expected_counts = Counter(map(comparable, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sources: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of ``sql``."""
    expected = run_sql(sources, sql)
    actual_schema = [
        (field.name, _to_duckdb_type(field.dataType)) for field in actual.schema
    ]
    expected_schema = [
        (name, str(dtype).replace('"', ""))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} differs from {expected_schema}"
    assert_rows(actual, expected.fetchall())


def _to_duckdb_type(dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        return f"{_to_duckdb_type(dtype.elementType)}[]"
    if isinstance(dtype, StructType):
        return f"STRUCT({', '.join(f'{field.name} {_to_duckdb_type(field.dataType)}' for field in dtype)})"
    return DUCKDB_TYPES.get(dtype.simpleString(), dtype.simpleString().upper())
