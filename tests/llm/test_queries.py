"""Compare query results against their reference SQL."""

import pytest

from tallyloom.llm import queries, sql
from tallyloom.llm.__main__ import main
from tests.llm.support import assert_matches_corpus_sql

EXPECTED = {
    queries.exact_dedup: sql.EXACT_GROUPS,
    queries.warc_round_trip: sql.WARC_CAPTURES,
    queries.substring_dedup: sql.REPEATED_SPANS,
    queries.decontamination: sql.CONTAMINATION,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, sample_sources, query):
    assert_matches_corpus_sql(
        query(spark, sample_sources), sample_sources, EXPECTED[query]
    )


def test_cli_writes_complete_result(spark, sample_sources, tmp_path):
    main(
        [
            "warc_round_trip",
            "--tables",
            sample_sources,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_corpus_sql(
        spark.read.parquet(str(tmp_path / "result")), sample_sources, sql.WARC_CAPTURES
    )
