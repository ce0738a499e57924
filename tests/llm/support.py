"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_matches_sql

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = "row doc key size words lines spans label position count copies host paths digest sources kept a.b".split()

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a document that has no id at all"),
    (None, None),
    (9004, "one row that comes twice\nline by line\nword for word"),
    (9004, "one row that comes twice\nline by line\nword for word"),
    (9005, "two rows share an id"),
    (9005, "but not a text"),
    (-3, "Ünïcödé 漢字 \U0001f600 no break here \x00 \x1c \x85 end"),
]


def create_test_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns that collide with internal column names."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS}
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_test_df(spark, rows, "doc_id BIGINT, text STRING")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_corpus_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    for table_name in "documents", "pages", "benchmark", "conversations":
        duckdb.default_connection().read_parquet(
            f"{folder}/{table_name}.parquet"
        ).create_view(table_name)
    assert_matches_sql(actual_df, folder, sql)
