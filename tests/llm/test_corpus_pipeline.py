"""Tests for the five pipeline stages, using a corpus with a targeted case for each. Texts and credentials are synthetic."""

import pytest

import corpus_pipeline
from cohortkit.operators.columns import create_small_dataframe
from cohortkit.runtime.workspace import materialize
from tests.llm.corpus import documents, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"north": "aeiklmnst", "east": "абвгдеклмн"}
QUESTION = random_text(20, 2000, ALPHABETS["north"])


def make_document(
    doc_id: int | None, language: str = "north", more: str = "", n_words: int = 300
) -> tuple:
    text = random_text(n_words, doc_id or -1000, ALPHABETS[language]) + more
    return doc_id, text, language, f"source {len(text) % 3}", len(text)


@pytest.fixture
def folder(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, folder):
    rows = [
        make_document(doc_id, language)
        for doc_id, language in enumerate(list(ALPHABETS) * 8, 1)
    ]
    rows += [
        (20, None, None, None, None),
        (21, "", "north", "source 0", 0),
        (22, "1 2 3", "east", None, 5),
    ]
    rows += [
        (30, *make_document(1)[1:]),
        (31, make_document(3)[1].upper(), None, None, None),
        make_document(5),
    ]
    rows += [
        make_document(40, more=" " + QUESTION),
        make_document(50, more=" password=hunter2hunter2"),
    ]
    rows += [make_document(None), make_document(60, n_words=50_000)]
    docs, dropped_ids = documents(spark, rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert list(dropped_ids.values()) == [[20, 21, 22], [5, 30, 31], [40], []]

    cleaned_rows = {row.doc_id: row for row in docs.collect()}
    original_texts = {row[0]: row[1] for row in rows}
    assert [
        doc_id
        for doc_id, row in cleaned_rows.items()
        if row.text != original_texts[doc_id]
    ] == [50]
    assert cleaned_rows[50].text.endswith(" password=<redacted>") and cleaned_rows[
        50
    ].n_chars == len(cleaned_rows[50].text)

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows))) and len(
        cleaned_rows
    ) < len(mixed_rows) <= 2 * len(cleaned_rows)
    assert all(row.text == cleaned_rows[row.doc_id].text for row in mixed_rows)


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
