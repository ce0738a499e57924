import random
import re
from collections import defaultdict

import pytest

from tallyloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    lower_ascii,
    random_words,
)
from tests.support.compare import assert_rows


def tokenize_normalized(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


def benchmark(spark, items):
    return create_test_df(spark, items, "item_id BIGINT, text STRING")


def assert_matches_brute_force(spark, rows, items, window=10, gram=5):
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, gram
    )
    assert_rows(result_df.drop("spans"), list(brute_force(rows, items, window)))


@pytest.mark.parametrize("window, gram, shortest", [(10, 5, 1), (10, 5, 9), (7, 2, 5)])
def test_finds_all_benchmark_matches(spark, window, gram, shortest):
    rng = random.Random(shortest)

    def random_text(length):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [(n, random_text(rng.randrange(max(shortest, 4), 16))) for n in range(25)]
    items += [(30, None), (31, "?!"), (None, random_text(12)), items[0]]
    items += [
        (32, "Twice"),
        (33, "share an"),
        (34, "漢字 \U0001f600 no break here"),
    ] * (shortest == 1)
    assert_matches_brute_force(
        spark,
        [(n, random_text(n % 45)) for n in range(200)] + EDGE_CASE_DOCUMENTS,
        items,
        window,
        gram,
    )


def test_merges_overlapping_spans_in_long_document(spark):
    words = random_words(random.Random(3), 100_000)
    items = [
        (1, " ".join(words[:25])),
        (2, " ".join(words[20:40])),
        (3, " ".join(words[-10:])),
    ]
    result_df = find_contamination(
        documents(spark, [(1, " ".join(words))]), benchmark(spark, items)
    )
    assert_rows(
        result_df.select("spans", "item_ids"),
        [([(1, 40), (99_991, 100_000)], [1, 2, 3])],
    )


def test_keeps_clean_rows_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "two rows share")]))
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df["doc_id", "text"],
        [row for row in EDGE_CASE_DOCUMENTS if row[1] != "two rows share an id"],
    )


def test_splits_words_only_on_ascii_separators(spark):
    rows = [(code, f"a{chr(code)}b") for code in [*range(300), 0x2028, 0x1F600]] + [
        (-1, "a\U0001f600é" * 200_000)
    ]
    expected = [
        (code, 2 if 0 <= code < 128 and not chr(code).isalnum() else 1)
        for code, _ in rows
    ]
    result_df = find_contamination(
        documents(spark, rows),
        create_test_df(spark, [(1, "b")], "item_id BIGINT, text STRING"),
    )
    assert_rows(
        result_df["doc_id", "n_words", "n_hit"],
        [(code, n_words, n_words - 1) for code, n_words in expected],
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")])
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS, [])
