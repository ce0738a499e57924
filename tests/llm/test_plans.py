"""Check the operators' physical plans, including materialized steps, for properties not visible in the results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.llm import queries
from tallyloom.llm.chat import format_conversations
from tests.llm.support import create_test_df


@pytest.fixture
def plans_of(capsys, monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    def capture_plans(query):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        query().explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize("query", [queries.line_dedup, queries.decontamination])
def test_winnowing_avoids_python_udfs_and_cross_joins(
    spark, sample_sources, plans_of, query
):
    plans = plans_of(lambda: query(spark, sample_sources))
    assert "array_min" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plans
    )
    assert "source#" not in plans.rpartition("== Physical Plan ==")[0]


@pytest.fixture
def log(spark):
    schema_ddl = (
        "conv_id INT, seq INT, message_id INT, kind STRING, role STRING, text STRING"
    )
    return create_test_df(spark, [(1, 1, 1, "delta", None, None)], schema_ddl)


def test_chat_formatting_avoids_python_udfs(log, plans_of):
    plans = plans_of(lambda: format_conversations(log))
    assert "collect_list" in plans and not re.search(
        "Python|Pandas|Arrow|SinglePartition", plans
    )


def test_log_partitioned_by_conversation_avoids_extra_shuffle(log, plans_of):
    assert plans_of(lambda: format_conversations(log)).count("Exchange") == 2
    assert (
        plans_of(lambda: format_conversations(log.repartition("conv_id"))).count(
            "Exchange"
        )
        == 1
    )
