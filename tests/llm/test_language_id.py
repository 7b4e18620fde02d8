"""Check the segmentation lattice against exhaustive enumeration, and held-out accuracy on synthetic languages."""

import math

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from cohortkit.llm.language_id import LanguageModel, filter_by_language_score
from cohortkit.llm.segmentation import Lattice, PieceTrie
from cohortkit.llm.words import split_words
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    "é".encode(),
    b"\xc3",
    b"\xa9",
]
ALPHABETS = {"north": "aeiklmnst", "south": "aeioulmnrs", "east": "абвгдеклмн"}
SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def make_examples(seeds: range) -> list[tuple]:
    return [
        (seed, random_text(25, seed, alphabet), language)
        for seed in seeds
        for language, alphabet in ALPHABETS.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "north"), (None, "no label", None)]
    return LanguageModel.fit(
        documents(spark, make_examples(range(60)) + invalid_rows, SCHEMA),
        max_texts_per_language=40,
    )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie.of(PIECES)
    words = ["abababa", "b", "éab", "ba ab"]
    frequencies = np.array([2, 1, 3, 1])
    models = np.log(np.random.default_rng(0).dirichlet(np.ones(trie.n_pieces), 2))
    lattice = Lattice(pa.array(words), trie)
    segmentations_by_word = [
        enumerate_segmentations(f" {word}".encode()) for word in words
    ]
    likelihoods = [
        [
            sum(math.exp(model[piece_ids].sum()) for piece_ids in segmentations)
            for segmentations in segmentations_by_word
        ]
        for model in models
    ]
    assert_allclose(lattice.log_likelihoods(models), np.log(likelihoods))

    counts = np.zeros(trie.n_pieces)
    for segmentations, likelihood, frequency in zip(
        segmentations_by_word, likelihoods[0], frequencies
    ):
        for piece_ids in segmentations:
            np.add.at(
                counts,
                piece_ids,
                frequency * math.exp(models[0][piece_ids].sum()) / likelihood,
            )
    assert_allclose(lattice.expected_counts(models[0], frequencies), counts)


def test_very_long_word_does_not_underflow():
    trie = PieceTrie.of([])
    actual = Lattice(pa.array(["x" * 4999]), trie).log_likelihoods(
        np.full((1, 256), -math.log(256))
    )
    assert_allclose(actual, [[-5000 * math.log(256)]])


def test_split_words_lowercases_and_strips_non_letters():
    [words] = split_words(pa.array(["L'Eau, 42 eau!", None, "", "EAU"]))
    assert words.vocabulary.take(words.word).to_pylist() == ["l eau", "eau", "eau"]
    assert words.text.tolist() == [0, 0, 3] and words.n_texts == 4


def test_predicts_language_of_held_out_texts(spark, model):
    held_out_df = documents(spark, make_examples(range(100, 200)), SCHEMA)
    predictions = held_out_df.select(
        "lang", model.predict(F.col("text")).alias("found")
    ).collect()
    assert model.languages == ["east", "north", "south"]
    assert all(
        row.found.language == row.lang and 0.9 < row.found.score <= 1
        for row in predictions
    )
    assert_allclose(np.exp(model.log_probabilities).sum(axis=1), 1, rtol=1e-4)


def test_prediction_does_not_truncate_long_text(spark, model):
    text = (
        random_text(20_000, 1, ALPHABETS["north"])
        + " "
        + random_text(60_000, 2, ALPHABETS["east"])
    )
    assert (
        documents(spark, [(1, text)])
        .select(model.predict(F.col("text")))
        .first()[0]
        .language
        == "east"
    )


def test_prediction_does_not_truncate_very_long_word(spark, model):
    text = "mnst" * 200_000 + "абвг" * 800_000
    assert (
        documents(spark, [(1, text)])
        .select(model.predict(F.col("text")))
        .first()[0]
        .language
        == "east"
    )


def test_filter_drops_texts_without_letters_and_fills_missing_languages(spark, model):
    north_text = random_text(30, 500, ALPHABETS["north"])
    non_alphabetic_rows = [
        (1, None, "north"),
        (2, "", None),
        (3, "12 ½ 😀 \u0301", "south"),
    ]
    docs = documents(
        spark,
        [
            *non_alphabetic_rows,
            (None, north_text, None),
            (4, north_text, "south"),
            (4, north_text, "south"),
        ],
        SCHEMA,
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "lang")) == [
        (None, "north"),
        (4, "south"),
        (4, "south"),
    ]
    undetermined_df = documents(spark, non_alphabetic_rows, SCHEMA).select(
        model.predict(F.col("text"))
    )
    assert [tuple(row[0]) for row in undetermined_df.collect()] == [("und", 0.0)] * 3


def test_filter_drops_texts_in_unseen_scripts_but_allows_short_quotations(spark, model):
    greek = random_text(40, 1, "αβγδεζηθ")
    chinese = random_text(40, 2, "山水火木金土日月")
    text_with_quote = (
        f"{random_text(100, 501, ALPHABETS['north'])} {random_text(5, 1, 'αβγδεζηθ')}"
    )
    docs = documents(
        spark,
        [(1, greek, None), (2, chinese, None), (3, text_with_quote, None)],
        SCHEMA,
    )
    unseen_script_predictions = [
        row[0]
        for row in docs.filter("doc_id < 3")
        .select(model.predict(F.col("text")))
        .collect()
    ]
    assert all(
        prediction.language in model.languages and 0 <= prediction.score < 0.01
        for prediction in unseen_script_predictions
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs, model).select("doc_id", "lang")
    ) == [(3, "north")]


def test_indistinguishable_languages_tie_and_are_filtered_out(spark):
    docs = documents(spark, [(1, "ab", "second"), (2, "ab", "first")], SCHEMA)
    model = LanguageModel.fit(docs, PieceTrie.of(PIECES), iterations=1)
    assert tuple(docs.select(model.predict(F.col("text"))).first()[0]) == ("first", 0.5)
    assert filter_by_language_score(docs, model).collect() == []


def test_model_without_training_rows_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, [], SCHEMA), PieceTrie.of(PIECES))
    docs = documents(spark, [(1, "word", None), (2, "42", None)], SCHEMA)
    assert [
        tuple(row[0]) for row in docs.select(model.predict(F.col("text"))).collect()
    ] == [("und", 0.0)] * 2
    assert collect_sorted_rows(
        filter_by_language_score(docs, model).select("doc_id")
    ) == [(1,)]
