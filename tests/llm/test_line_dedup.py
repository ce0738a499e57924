import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, size

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.llm.corpus import WHITE_SPACE
from tallyloom.llm.line_dedup import remove_repeated_runs, strip_repeated_runs
from tallyloom.llm.winnowing import explode_fingerprints, gram_hashes
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    read_rows,
    split_words,
)
from tests.support.compare import assert_rows


def deduplicate_and_sort(rows):
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def find_duplicate_lines(rows):
    lines_by_row = {
        row: [line.strip(WHITE_SPACE) for line in (row[1] or "").split("\n")]
        for row in deduplicate_and_sort(rows)
    }
    doc_freq = Counter(line for lines in lines_by_row.values() for line in set(lines))
    seen_lines = set()
    seen_docs = set()
    duplicate_lines = {row: set() for row in lines_by_row}
    for row, lines in lines_by_row.items():
        doc_key = tuple(filter(None, lines))
        is_duplicate_doc = doc_key in seen_docs
        for index, line in enumerate(lines):
            if (
                line
                and line in seen_lines
                and (
                    is_duplicate_doc
                    or len(line) >= 40
                    or len(split_words(line)) * doc_freq[line] >= 20
                )
            ):
                duplicate_lines[row].add(index)
            seen_lines.add(line)
        seen_docs.add(doc_key)
    return duplicate_lines


def brute_force(rows, min_lines, duplicate_lines=None):
    seen_windows, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        lines, removed = text.split("\n") if text else [], set(
            duplicate_lines[doc_id, text] if duplicate_lines else ()
        )
        non_blank_lines = [
            (index, line.strip(WHITE_SPACE))
            for index, line in enumerate(lines)
            if line.strip(WHITE_SPACE)
        ]
        for start in range(len(non_blank_lines) - min_lines + 1):
            indices, window = zip(*non_blank_lines[start : start + min_lines])
            if window in seen_windows:
                removed.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window)
        remaining_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = doc_id, len(lines), len(removed), remaining_text
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, min_lines=3, gram=2):
    result_df = remove_repeated_runs(documents(spark, rows), min_lines, gram)
    assert_rows(
        result_df.select("doc_id", "n_lines", size("removed_lines"), "text"),
        brute_force(rows, min_lines),
    )


def test_fingerprints_are_distinct_leftmost_window_minima(spark):
    rng = random.Random(2)
    tokens_df = create_test_df(
        spark,
        [(n, rng.choices("ab", k=n)) for n in range(40)],
        "id INT, tokens ARRAY<STRING>",
    )
    expected = set()
    for row_id, hashes in tokens_df.select(
        "id", gram_hashes(col("tokens"), 2)
    ).collect():
        for start in range(len(hashes or []) - 4):
            expected.add(
                (
                    row_id,
                    *min(
                        (hashes[index], index + 1) for index in range(start, start + 5)
                    ),
                )
            )
    assert_rows(
        explode_fingerprints(tokens_df, "tokens", gram=2, window=6).select(
            "id", "fingerprint", "position"
        ),
        expected,
    )


@pytest.mark.parametrize("min_lines, gram", [(3, 2), (1, 1), (6, 2)])
def test_removes_repeated_runs_after_first_occurrence(spark, min_lines, gram):
    rng = random.Random(min_lines)
    lines = ["red", "green", "blue", "grey", "  red\r", "", " "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(16)))) for n in range(150)]
    assert_matches_brute_force(spark, rows + EDGE_CASE_DOCUMENTS, min_lines, gram)


def test_handles_long_document_and_high_frequency_run(spark):
    long_text = "\n".join(f"line {n % 30_000}" for n in range(60_000))
    assert_matches_brute_force(
        spark,
        [
            (0, long_text),
            *((n, f"own {n}\nall\nrights\nreserved") for n in range(1, 2000)),
        ],
    )


def test_removes_short_runs_and_single_lines_but_keeps_coincidental_repeats(spark):
    # Each case is an (input, expected output) pair of synthetic texts.
    long_line = " ".join(["word"] * 51)
    cjk_line = "字" * 40
    first_doc = f"a\nb\n{long_line}\nYes.\n{cjk_line}\nAll rights reserved.\nShare\n{cjk_line[1:]}"
    cases = [
        (first_doc, first_doc),
        ("pair\na\n\nb", "pair"),
        (f"x\n {long_line}\r\ny", "x\ny"),
        (f"{cjk_line}\nz", "z"),
    ]
    cases += [
        (f"{long_line} too\nbetween\n{long_line} too", f"{long_line} too\nbetween"),
        (long_line, ""),
    ]
    cases += [("Yes.", "Yes."), ("Yes.\n", ""), (f"{cjk_line[1:]}\nw",) * 2]
    cases += [(f"notice {n}\nAll rights reserved.", f"notice {n}") for n in range(6)]
    cases += [(f"button {n}\nShare", f"button {n}") for n in range(19)]
    cases += [(f"No.\nquestion {n}\nNo.",) * 2 for n in range(19)]
    indexed_cases = [*enumerate(cases), (len(cases) - 1, cases[-1])]
    docs_df = documents(spark, [(n, text) for n, (text, _) in indexed_cases])
    expected = [(n, expected_text) for n, (_, expected_text) in indexed_cases]
    assert_rows(remove_repeated_runs(docs_df)["doc_id", "text"], expected)
    assert_rows(
        corpus_pipeline.dedup_lines(spark, docs_df, "")["doc_id", "text"],
        [row for row in expected if row[1]],
    )


def test_combined_run_and_single_line_dedup_matches_brute_force(spark):
    rng = random.Random(4)
    lines = [f"w{n} " * rng.choice([1, 2, 4, 12]) for n in range(150)] + ["", " "] * 10
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(200)
    ] + EDGE_CASE_DOCUMENTS
    result_df = remove_repeated_runs(documents(spark, rows)).select(
        "doc_id", "n_lines", size("removed_lines"), "text"
    )
    assert_rows(result_df, brute_force(rows, 2, find_duplicate_lines(rows)))


def test_drops_emptied_documents_and_updates_n_chars(spark):
    docs_df = documents(
        spark,
        [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "new\na\n\nb\nc"), (4, None), (5, "")],
    )
    docs_df = docs_df.withColumn("n_chars", lit(99).cast("long"))
    deduplicated_df = strip_repeated_runs(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df["doc_id", "text", "n_chars"],
        [(1, "a\nb\nc", 99), (3, "new", 3), (4, None, 99), (5, "", 99)],
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_query_matches_brute_force(spark, sample_sources):
    rows = read_rows(sample_sources, "documents", "doc_id", "text")
    assert_rows(
        queries.line_dedup(spark, sample_sources),
        brute_force(rows, 2, find_duplicate_lines(rows)),
    )
