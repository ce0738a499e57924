from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyloom.llm import language_id, queries
from tallyloom.llm.corpus import read_table
from tallyloom.llm.language_id import (
    keep_known_languages,
    detect_language,
    learn_profiles,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, create_test_df
from tests.support.compare import assert_rows

LABELLED_TEXTS = [
    ("en", "The weather there is rather rough, though the other north is worth it."),
    ("de", "Ich möchte nicht, daß die schönen Bücher sich zwischen Töpfen verstecken!"),
    ("de", "Ich möchte nicht"),
    ("de", "Ich möchte nicht"),
    ("twin", "The weather there is rather rough, though the other north is worth it."),
    ("digits", "12 34"),
    ("en", None),
    (None, "unlabelled"),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        ).split():
            padded = f" {word} "
            counts.update(
                padded[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(padded) - n + 1)
            )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def nearest(text, size):
    doc_profile = build_ngram_profile([text], size)
    distances = []
    for language in "de", "en", "twin":
        lang_profile = build_ngram_profile(
            [text for label, text in LABELLED_TEXTS if label == language], size
        )
        rank_diffs = (
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(doc_profile)
        )
        distances.append((sum(rank_diffs), language))
    return (
        (min(distances)[1], 1 - min(distances)[0] / (len(doc_profile) * size))
        if doc_profile
        else ("und", 0.0)
    )


def train_profiles(spark, rows=LABELLED_TEXTS, **options):
    return learn_profiles(
        create_test_df(spark, rows, "lang STRING, text STRING"), **options
    )


@pytest.mark.parametrize("step", [7, 2**20])
def test_predictions_match_reference_regardless_of_chunk_size(spark, monkeypatch, step):
    monkeypatch.setattr(language_id, "_STEP", step)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "WHETHER or not"),
        (2, "schöne İ"),
        (3, "1 + 2"),
        (4, "the " * 50 + "ich " * 3000),
    ]
    result_df = documents(spark, rows).select(
        "doc_id", detect_language(spark, col("text"), train_profiles(spark, size=60))
    )
    assert_rows(result_df, [(doc_id, nearest(text, 60)) for doc_id, text in rows])


def test_filters_out_unknown_languages(spark):
    docs_df = documents(
        spark,
        [
            (1, "the other weather " * 100_000),
            (2, "совсем другой язык"),
            (3, "42"),
            (4, None),
        ],
    )
    filtered_df = keep_known_languages(docs_df, train_profiles(spark))
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), [(1,)])
    assert keep_known_languages(docs_df.limit(0), train_profiles(spark)).isEmpty()


def test_empty_training_set_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    profiles = train_profiles(spark, [])
    assert_rows(
        docs_df.select(detect_language(spark, col("text"), profiles)),
        [(("und", 0.0),)] * 2,
    )
    assert_rows(keep_known_languages(docs_df, profiles).select("doc_id"), [(1,)])


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_profiles(spark, size=10, max_languages=2)


def test_held_out_accuracy(spark, sample_sources):
    predictions_df = queries.language_id(spark, sample_sources)
    rows = predictions_df.join(
        read_table(spark, sample_sources, "documents"), "doc_id"
    ).collect()
    held_out_matches = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert 0.15 < len(held_out_matches) / len(rows) < 0.25 and sum(
        held_out_matches
    ) >= 0.98 * len(held_out_matches)
    assert all(0 <= row.score <= 1 for row in rows)
