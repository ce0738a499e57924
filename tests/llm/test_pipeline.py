"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_test_df

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_tables(spark, folder, doc_rows, benchmark_rows):
    create_test_df(spark, doc_rows, COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_test_df(spark, benchmark_rows, "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(10)

    def random_line(n_words=40):
        return " ".join(
            "".join(rng.choices("etaoinshrdlucmw", k=rng.randint(2, 6)))
            for _ in range(n_words)
        )

    texts = {n: random_line() for n in range(30)} | {30: random_line(20_000)}
    footer = "\n".join(random_line(5) for _ in range(3))
    benchmark_text = random_line(12)
    texts |= {
        40: "12345",
        41: "другой язык",
        42: f"{random_line()}\n{footer}",
        43: f"{random_line()}\n{footer}",
        44: footer,
    }
    texts |= {45: f"{texts[0]} more", 46: f"{random_line()} {benchmark_text.upper()}"}
    rows = [
        (n, text, None if n == 41 else "en", f"s{n % 3}", len(text))
        for n, text in texts.items()
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        if doc_id != -3
    ]
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, folder):
            stage_inputs.append(docs_df.collect())
            return stage(session, docs_df, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [(1, benchmark_text)])
    )
    ids_by_stage = [{row.doc_id for row in input_rows} for input_rows in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{40, 41, 9001, 9002, 9003}, {44}, {45}, {46}]
    clean_texts = {row.doc_id: row.text for row in stage_inputs[-1]}
    assert clean_texts[43] == texts[43].split("\n")[0] and all(
        clean_texts[n] == texts[n] for n in [*range(31), 42]
    )
    assert [row.doc_id for row in stage_inputs[-1]].count(9004) == 1
    mixed_rows = mixed_df.collect()
    assert (
        set(mixed_rows) <= set(stage_inputs[-1])
        and max(map(mixed_rows.count, mixed_rows)) == 2
    )


def test_empty_tables(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (
        mixed_df.isEmpty()
        and mixed_df.columns == create_test_df(spark, [], COLUMNS).columns
    )
