import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jaccard_join, queries, shingle_sets
from tallyloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tallyloom.llm.prefix_signatures import PrefixScheme
from tallyloom.llm.word_hashes import hash_words, mix64
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    random_words,
    read_rows,
    split_words,
)
from tests.support.compare import assert_rows


def shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1) if words else 0)
    }


def links(doc_shingles, threshold_percent):
    for (a, left), (b, right) in combinations(enumerate(doc_shingles), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                yield a, b, overlap / (len(left) + len(right) - overlap)


def brute_force(rows, config=SimilarityConfig()):
    doc_shingles = [shingles(text, config.words) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b, _ in links(doc_shingles, config.percent):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components = [
                merged if index in merged else component
                for index, component in enumerate(components)
            ]
    min_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, doc_shingles, min_ids)
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by applying a few random edits to earlier ones, so similarities straddle any threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, length) for length in (1, 3, 5, 6, 8, 12, 20, 36, 68, 140)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(3)
            )
        texts.append(words)
    return [
        (n, rng.choice([" ", "\n"]).join(words).replace("w", "wW"[n % 2]))
        for n, words in enumerate(texts)
    ]


def assert_matches_brute_force(spark, rows, config=SimilarityConfig()):
    result_df = similarity_components(documents(spark, rows), config)
    assert_rows(
        result_df["doc_id", "n_shingles", "component_id"], brute_force(rows, config)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAé\x00 \n\x0b\x1c", max_size=40), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, word_counts = hash_words(
        pa.array(["skipped", *texts]).slice(1), fold_case=True
    )
    words = [word for text in texts for word in split_words(lower_ascii(text))]
    assert word_counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize("percent", [10, 50, 75, 90, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (4, 12), (1, 1, 1)])
def test_similar_sets_share_signature_with_valid_overlap_bound(percent, class_limits):
    doc_shingles = [
        shingles(text, 2) for _, text in generate_near_duplicates(percent, 120)
    ]
    frequencies = Counter(
        shingle for shingle_set in doc_shingles for shingle in sorted(shingle_set)
    )
    tokens = dict(zip(frequencies, mix64(np.arange(len(frequencies), dtype=np.uint64))))

    def compute_signature_bounds(shingle_set):
        repeated = sorted(
            (frequencies[shingle], tokens[shingle])
            for shingle in shingle_set
            if frequencies[shingle] > 1
        )
        if not repeated:
            return {}
        counts, sorted_tokens = map(np.array, zip(*repeated))
        batches = PrefixScheme(percent, class_limits).signatures(
            len(shingle_set), sorted_tokens, counts
        )
        return {
            signature: bound
            for hashes, bounds in batches
            for signature, bound in zip(hashes, bounds)
        }

    doc_bounds = [compute_signature_bounds(shingle_set) for shingle_set in doc_shingles]
    for a, b, _ in links(doc_shingles, percent):
        pair_bounds = [
            min(doc_bounds[a][sig], doc_bounds[b][sig])
            for sig in doc_bounds[a].keys() & doc_bounds[b].keys()
        ]
        assert max(pair_bounds, default=0) >= len(doc_shingles[a] & doc_shingles[b])


def test_components_match_brute_force_across_chunks_and_frequency_classes(
    spark, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "CHUNK_BYTES", 3000)
    assert_matches_brute_force(
        spark,
        generate_near_duplicates(6, 500) + EDGE_CASE_DOCUMENTS,
        SimilarityConfig(class_limits=(4, 20)),
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    candidate_counts = []
    original_verified = jaccard_join._SignatureIndex.verified
    base_doc = random_words(rng, 150)
    long_doc = random_words(rng, 60_000)
    rows = [
        (n, " ".join([*base_doc[: n % 150], f"edit{n}", *base_doc[n % 150 + 1 :]]))
        for n in range(1500)
    ]
    rows += [
        (2000, " ".join(long_doc)),
        (2001, " ".join(long_doc[5000:])),
        (2002, " ".join(long_doc[:30_000])),
    ]

    def count_and_verify(index, pairs):
        candidate_counts.append(pairs.count())
        return original_verified(index, pairs)

    monkeypatch.setattr(jaccard_join._SignatureIndex, "verified", count_and_verify)
    component_sizes_df = (
        similarity_components(documents(spark, rows)).groupBy("component_id").count()
    )
    assert_rows(component_sizes_df, [(0, 1500), (2000, 2), (2002, 1)])
    assert sum(candidate_counts) < 10 * len(rows)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicates(8, 120)
    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    texts = sorted(first_ids, key=first_ids.get)
    expected = links([shingles(text, 3) for text in texts], 60)
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(words=3, percent=60, class_limits=(3,))
    )
    assert_rows(
        pairs_df,
        [
            (first_ids[texts[a]], first_ids[texts[b]], jaccard)
            for a, b, jaccard in expected
        ],
    )
    assert_rows(membership_df, [(doc_id, first_ids[text]) for doc_id, text in rows])


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (9999, "BUT  not a text")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df["doc_id", "text"], set(EDGE_CASE_DOCUMENTS))


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_query_matches_brute_force(spark, sample_sources):
    rows = read_rows(sample_sources, "documents", "doc_id", "text")
    assert_rows(queries.jaccard_join(spark, sample_sources), brute_force(rows))
