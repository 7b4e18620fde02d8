"""Toxicity scoring as expected severity, using ordinal regression on sparse word features.

Spark counts words in a bounded sample of labelled documents and selects those that distinguish toxic from clean
text. The regression is fitted on the frequencies of these terms in the sample. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.ordinal import (
    SparseRows,
    compute_exceedance_probabilities,
    fit_ordinal,
)
from cohortkit.llm.words import WordBatch, split_words
from cohortkit.runtime.session import get_shuffle_partitions
from cohortkit.runtime.workspace import materialize


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Up to `max_documents` labelled documents are sampled by hash, then deduplicated by text.

    A word is selected as a term if it is at least `min_ratio` times as frequent in toxic texts as in clean ones. The
    `max_terms` terms with the highest ratios are kept. `l2` is the L2 regularisation strength.
    """

    max_documents: int = 50_000
    max_terms: int = 4096
    min_ratio: float = 20.0
    l2: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with one weight per term and `thresholds` between the ascending `grades`. Grade 0 is clean."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_col: str = "toxic",
        split_toxic_into: int | None = None,
        training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Fit the model on `labels`, which map ids to integer severity grades: 0 is clean, higher is more severe.

        For binary labels, `split_toxic_into` bins the toxic documents into that many equally sized grades by
        term density, the fraction of their words that are selected terms.

        Labels with a null id or grade, or with no matching document text, are ignored. A text with several labels
        takes the highest. With a single grade, the model always predicts it; with none, it predicts grade 0.
        """
        sample = materialize(
            _sample_labelled_documents(
                docs, labels, grade_col, training.max_documents, id_col, text_col
            )
        )
        terms = _select_toxic_terms(sample, training)
        grades, term_freqs = _collect_sample_term_frequencies(sample, terms)
        if split_toxic_into and grades.any():
            density = term_freqs.times(np.ones(len(terms)))
            bin_edges = np.quantile(
                density[grades > 0], np.arange(1, split_toxic_into) / split_toxic_into
            )
            grades = np.where(grades > 0, 1 + np.searchsorted(bin_edges, density), 0)
        unique_grades, levels = np.unique(grades, return_inverse=True)
        weights, thresholds = fit_ordinal(
            _scale_term_frequencies(term_freqs), levels, training.l2
        )
        return cls(
            terms,
            weights,
            thresholds,
            unique_grades if len(unique_grades) else np.zeros(1, int),
        )

    def predict(self, text: Column) -> Column:
        """Predict `severity` (expected grade), `grade` (median) and `p_toxic` (probability of a grade above 0).

        The full text is scored. Null or empty text gets the same score as any text with no matching terms.
        """
        terms = pa.array(self.terms, "string")
        weights = self.weights
        thresholds = self.thresholds
        grades = self.grades

        @F.arrow_udf("severity double, grade int, p_toxic double")
        def score(texts: pa.Array) -> pa.Array:
            scores = [
                _scale_term_frequencies(_compute_term_frequencies(words, terms)).times(
                    weights
                )
                for words in split_words(texts)
            ]
            p_exceeds = compute_exceedance_probabilities(
                np.concatenate([np.zeros(0), *scores]), thresholds
            )
            p_at_least = np.hstack(
                [np.ones((len(texts), 1)), p_exceeds, np.zeros((len(texts), 1))]
            )
            columns = {
                "severity": grades[0] + p_exceeds @ np.diff(grades),
                "grade": grades[(p_exceeds > 0.5).sum(axis=1)].astype(np.int32),
                "p_toxic": p_at_least[:, np.searchsorted(grades, 0, "right")],
            }
            return pa.record_batch(columns).to_struct_array()

        return score(text)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, a `toxic` flag (`p_toxic` > 0.5) and the model's predictions.

    Null ids and duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        column(id_col).alias("id"), model.predict(column(text_col)).alias("scores")
    )
    return scored.select(
        F.col("id").alias(id_col),
        (F.col("scores.p_toxic") > 0.5).alias("toxic"),
        "scores.*",
    )


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    valid_labels = labels.select(
        column(id_col).alias("id"), column(grade_col).cast("int").alias("grade")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    texts = docs.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).dropna()
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )


def _select_toxic_terms(
    sample: DataFrame, training: ToxicityTrainingConfig
) -> list[str]:
    """Select the words with the highest ratio of toxic to clean document frequency."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["grade"].to_numpy() > 0
            row_offset = 0
            for words in split_words(batch["text"]):
                text_idx, word_idx, _ = _count_index_pairs(words.text, words.word)
                toxic_mask, row_offset = (
                    is_toxic[row_offset + text_idx],
                    row_offset + words.n_texts,
                )
                counts = [
                    np.bincount(word_idx[mask], minlength=len(words.vocabulary))
                    for mask in (toxic_mask, ~toxic_mask)
                ]
                yield pa.record_batch(
                    [words.vocabulary, *counts], ["word", "toxic", "clean"]
                )

    n_toxic, n_clean = sample.agg(
        F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") <= 0)
    ).first()
    counts = sample.mapInArrow(
        count_document_frequencies, "word string, toxic long, clean long"
    )
    counts = counts.repartition(
        get_shuffle_partitions(sample.sparkSession), "word"
    ).groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Smooth the ratio by moving one count from toxic to clean, so that rare words need more evidence.
    ratio = (
        (F.col("toxic") - 1) / max(n_toxic, 1) / ((F.col("clean") + 1) / (n_clean + 1))
    )
    top_terms = (
        counts.filter(ratio >= training.min_ratio)
        .orderBy(ratio.desc(), "word")
        .limit(training.max_terms)
    )
    return [row.word for row in top_terms.collect()]


def _count_index_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) index pairs and their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | columns, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _compute_term_frequencies(words: WordBatch, terms: pa.Array) -> SparseRows:
    """Build a sparse document-term matrix of term counts divided by each text's word count."""
    term_idx = pc.index_in(words.vocabulary, terms).fill_null(-1).to_numpy()[words.word]
    text_idx, term_idx, counts = _count_index_pairs(
        words.text[term_idx >= 0], term_idx[term_idx >= 0]
    )
    return SparseRows(
        (words.n_texts, len(terms)),
        text_idx,
        term_idx,
        counts / np.bincount(words.text)[text_idx],
    )


def _scale_term_frequencies(shares: SparseRows) -> SparseRows:
    """Scale each text's term frequencies to sum to the square root of its term density in percent.

    Scores then depend on term density rather than text length, and high densities do not dominate.
    """
    density = shares.times(np.ones(shares.shape[1]))
    return SparseRows(
        shares.shape,
        shares.row,
        shares.feature,
        10 * shares.value / np.sqrt(density[shares.row]),
    )


def _collect_sample_term_frequencies(
    sample: DataFrame, terms: list[str]
) -> tuple[np.ndarray, SparseRows]:
    """Collect the bounded sample's grades and term frequencies, in an order independent of partitioning."""
    vocabulary = pa.array(terms, pa.string())

    @F.arrow_udf("array<struct<term: long, share: double>>")
    def extract_term_frequencies(texts: pa.Array) -> pa.Array:
        chunks = []
        for words in split_words(texts):
            term_freqs = _compute_term_frequencies(words, vocabulary)
            offsets = np.searchsorted(
                term_freqs.row, np.arange(words.n_texts + 1)
            ).astype(np.int32)
            entries = pa.record_batch(
                {"term": term_freqs.feature, "share": term_freqs.value}
            ).to_struct_array()
            chunks.append(pa.ListArray.from_arrays(offsets, entries))
        return pa.concat_arrays(chunks)

    table = sample.select(
        F.xxhash64("text").alias("draw"),
        "grade",
        extract_term_frequencies("text").alias("cells"),
    ).toArrow()
    table = table.sort_by("draw")
    entries = table["cells"].combine_chunks()
    term_idx, frequencies = (field.to_numpy() for field in entries.flatten().flatten())
    matrix = SparseRows(
        (len(table), len(terms)),
        pc.list_parent_indices(entries).to_numpy(),
        term_idx,
        frequencies,
    )
    return table["grade"].to_numpy(), matrix
