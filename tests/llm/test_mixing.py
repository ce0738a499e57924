import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.llm import mixing, queries
from tallyloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tallyloom.llm.token_flow import COST_STEPS_PER_EPOCH, route_tokens, allocate_quotas
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_test_df, split_words
from tests.support.compare import assert_rows

COLUMNS = "doc_id BIGINT, text STRING, source STRING"


def test_redistributes_quota_exceeding_cap():
    quotas = allocate_quotas(
        Fraction(100),
        {"a": 5, "b": 2, "c": 1, "d": 1},
        {"a": 10, "b": 40, "c": 90, "d": 90, "e": 9},
    )
    assert quotas == {"a": 10, "b": 40, "c": 25, "d": 25, "e": 0}


@pytest.mark.parametrize("seed", range(40))
def test_token_routing_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randrange(5)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randrange(5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[node] > 2 * sizes[node] for node in sizes) or any(
            inflow[node] > quotas[node] for node in quotas
        ):
            return -1, 0
        costs = (
            -(-n * COST_STEPS_PER_EPOCH // sizes[node])
            for node in sizes
            for n in range(1, outflow[node] + 1)
        )
        return sum(amounts), -sum(costs)

    flows = route_tokens(sizes, quotas, max_epochs=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flows[source][pattern] for pattern, source in arcs]) == best_score
    )


def test_assigns_shared_documents_to_most_oversampled_source(spark):
    patterns = [["news"], ["web", "news", "web"], ["web"], ["web"], [], None]
    rows = [(n, "ten words " * 5, patterns[n % 6]) for n in range(960)]
    docs_df = create_test_df(
        spark, rows, "doc_id BIGINT, text STRING, tags ARRAY<STRING>"
    )
    mix = plan_mix(docs_df, MixConfig({"news": 1, "web": 1}, share=1), source="tags")
    assert mix.flows == {
        "news": {("news",): 2400, ("news", "web"): 2400},
        "web": {("web",): 4800},
    }
    sample_stats_df = mix.selection.groupBy("sources").agg(
        F.sum(col("copies") * col("size")), F.max("copies")
    )
    assert_rows(
        sample_stats_df,
        [
            (["news"], 2400, 2),
            (["news", "web"], 2400, 2),
            (["web"], 4800, 2),
            ([], 0, 0),
        ],
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    docs_df = create_test_df(
        spark,
        [(n, "word " * (1 + n % 40), "hot" if n % 3 else "cold") for n in range(600)],
        COLUMNS,
    )

    def collect_sample(df, seed):
        return set(
            plan_mix(df, MixConfig(seed=seed)).selection["doc_id", "copies"].collect()
        )

    baseline = collect_sample(docs_df, 0)
    monkeypatch.setattr(mixing, "_BITS_PER_LEVEL", 4)
    assert (
        collect_sample(docs_df.repartition(3), 0)
        == baseline
        != collect_sample(docs_df, 1)
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (doc_id, text, None if doc_id == 9004 else "named")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    rows.append((1, "long " * 200_000, "named"))
    docs_df = create_test_df(spark, rows, COLUMNS)
    mixed_df = mix_documents(docs_df, MixConfig(share=2))
    assert mixed_df.columns == docs_df.columns
    assert_rows(
        mixed_df["doc_id", "text", "source"],
        2 * [row for row in rows if split_words(row[1])],
    )


def test_empty_table(spark):
    assert mix_documents(create_test_df(spark, [], COLUMNS)).isEmpty()


def test_raises_when_max_patterns_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 membership"):
        plan_mix(
            create_test_df(spark, [(1, "a", "x"), (2, "b", "y")], COLUMNS),
            MixConfig(max_patterns=1),
        )


def test_query_meets_per_source_token_targets(spark, sample_sources):
    rows = queries.source_mixing(spark, sample_sources).collect()
    sizes = Counter()
    sampled_tokens = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = {}
    while weights:
        tokens_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        for source in [
            name
            for name in weights
            if tokens_per_weight * weights[name] > 2 * sizes[name]
        ] or list(weights):
            targets[source] = min(
                tokens_per_weight * weights.pop(source), 2 * sizes[source]
            )
    assert all(
        row.source_size == sizes[row.source]
        and row.taken in (0, row.size, 2 * row.size)
        for row in rows
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.02)
