import random
from collections import defaultdict
from hashlib import sha256

from tallyloom.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, split_words
from tests.support.compare import assert_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    ]


def assert_matches_brute_force(spark, rows, **options):
    assert_rows(
        group_exact_duplicates(documents(spark, rows), **options).drop(
            "identity", "doc"
        ),
        brute_force(rows),
    )


def test_distinguishes_texts_with_shared_blocks(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aaé \n", k=rng.randrange(14)))) for n in range(900)
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_DOCUMENTS, block_bytes=3)


def test_handles_large_duplicate_group_and_long_texts(spark):
    long_text = "long text " * 100_000
    rows = [(n, "the same" + " " * (n % 3)) for n in range(3000)]
    assert_matches_brute_force(
        spark,
        rows
        + [
            (-1, long_text),
            (-2, long_text.replace(" ", "\t\t")),
            (-4, long_text + "!"),
        ],
        block_bytes=2**17,
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force(EDGE_CASE_DOCUMENTS) if row[3]],
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])
