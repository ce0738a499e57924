import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from tallyloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_words, split_words
from tests.support.compare import assert_rows


def brute_force(rows, window):
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for _, words in tokenized_docs
        for start in range(len(words) - window + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start in range(len(words))
            if ngram_counts[words[start : start + window]] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), tuple(
            word for index, word in enumerate(words) if index not in removed
        )


def assert_matches_brute_force(spark, rows, window=35, sharding=ShardingConfig()):
    result = remove_repeated_spans(documents(spark, rows), window, sharding).collect()
    summaries = [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in result
    ]
    assert Counter(summaries) == Counter(brute_force(rows, window))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=12), st.integers(1, 2), min_size=1
    ),
    st.text("abc"),
)
def test_matching_statistics(passages, unindexed_text):
    automaton = SuffixAutomaton.of(passages.items())

    def count_occurrences(substring):
        return sum(
            n
            for text, n in passages.items()
            for start in range(len(text))
            if text.startswith(substring, start)
        )

    for text, is_indexed in [
        *((text, True) for text in passages),
        (unindexed_text, False),
    ]:
        expected = [
            max(
                (
                    n
                    for n in range(1, end + 1)
                    if count_occurrences(text[end - n : end]) > is_indexed
                ),
                default=0,
            )
            for end in range(1, len(text) + 1)
        ]
        assert list(automaton.matching_statistics(text, is_indexed)) == expected


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(gram=3, broadcast_words=300),
        ShardingConfig(gram=5, max_occurrences=2, broadcast_words=0, block_words=20),
    ],
)
def test_removed_words_are_independent_of_sharding(spark, sharding):
    rng = random.Random(4)
    shared_words = random_words(rng, 150)

    def generate_fragment():
        start = rng.randrange(len(shared_words))
        shared_span = shared_words[start : start + rng.randrange(20)]
        return rng.choice(
            [shared_span, random_words(rng, 9), random_words(rng, 12, vocabulary=2)]
        )

    rows = [
        (n, " ".join(word for _ in range(n % 4) for word in generate_fragment()))
        for n in range(120)
    ]
    rows += [
        (200, "again " * 8),
        (201, "once " * 7),
        (202, "to and fro " * 3),
        (203, "hither thither " * 5),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_DOCUMENTS, 7, sharding)


def test_handles_long_documents_and_high_frequency_passage(spark):
    rng = random.Random(5)
    long_doc = random_words(rng, 40_000)
    shared_passage = random_words(rng, 60)
    rows = [
        (
            n,
            " ".join(
                random_words(rng, 20) + shared_passage[: 30 + n % 31] + [f"end{n}"]
            ),
        )
        for n in range(600)
    ]
    assert_matches_brute_force(
        spark,
        rows
        + [
            (-1, " ".join(long_doc + long_doc[5000:15_000])),
            (-2, " ".join(long_doc[:34])),
            (-4, "la " * 10_000),
        ],
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result = remove_repeated_spans(
        documents(spark, [(1, "a\n\nx y  z\tb\nc"), (2, "x\ny z"), (3, None)]), 3
    )
    assert_rows(
        result["doc_id", "spans", "text"],
        [(1, [(1, 4)], "a\n\nb\nc"), (2, [(0, 3)], ""), (3, [], None)],
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])
