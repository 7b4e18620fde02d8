"""Language identification using unigram models that marginalise over all segmentations.

All languages share a fixed public vocabulary of byte-level pieces, with separate piece probabilities per language.
A text's likelihood is summed over every segmentation of its words, which avoids the bias of a single tokenization
towards the languages the tokenizer was trained on. The probabilities are fitted by expectation maximisation (EM).

An additional background model with a uniform distribution over pieces represents unknown languages.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.arrays import slices_by_weight
from cohortkit.llm.rows import make_unique_column_name
from cohortkit.llm.segmentation import Lattice, PieceTrie
from cohortkit.llm.words import WordBatch, split_words
from cohortkit.runtime.session import get_shuffle_partitions
from cohortkit.runtime.workspace import materialize

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# With 50,000 pieces, this caps the broadcast model at 100 MB.
MAX_LANGUAGES = 500

# Probability mass spread uniformly within each language so that unseen pieces have non-zero probability.
_SMOOTHING = 0.01
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Piece `log_probabilities` and `log_priors` for each language in the sorted `languages` list."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: str | PieceTrie | None = None,
        max_texts_per_language: int = 1000,
        iterations: int = 3,
        text_col: str = "text",
        language_col: str = "lang",
    ) -> "LanguageModel":
        """Fit a model on rows with a non-null text and language. If there are none, the model has no languages.

        Up to `max_texts_per_language` distinct texts are sampled by hash and used in full. Priors are based on all
        distinct texts. `vocabulary` is a trie or a rank file path; the default file is read from `TOKENIZER_DIR`.
        """
        if not isinstance(vocabulary, PieceTrie):
            vocabulary = PieceTrie.from_rank_file(
                vocabulary or _get_default_vocabulary_path()
            )
        labelled = docs.select(
            column(language_col).alias("language"), column(text_col).alias("text")
        ).dropna()
        labelled = labelled.withColumn("draw", F.xxhash64("language", "text"))
        hashes = materialize(labelled.select("language", "draw").distinct())
        sizes = dict(
            sorted(
                hashes.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
            )
        )
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_col} has more than {MAX_LANGUAGES} different values"
            )

        log_probabilities = np.full(
            (len(sizes), vocabulary.n_pieces), -np.log(vocabulary.n_pieces), np.float32
        )
        if sizes:
            words = materialize(
                _count_words(
                    _sample_per_language(
                        labelled, hashes, sizes, max_texts_per_language
                    )
                )
            )
            for _ in range(iterations):
                counts = _compute_expected_piece_counts(
                    words, vocabulary, log_probabilities
                )
                probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
                log_probabilities = np.log(
                    (1 - _SMOOTHING) * probs + _SMOOTHING / vocabulary.n_pieces,
                    dtype="f4",
                )
        n_texts = np.array(list(sizes.values()))
        return cls(
            vocabulary, list(sizes), np.log(n_texts / n_texts.sum()), log_probabilities
        )

    def predict(self, text: Column, unknown_odds: float = 1e-6) -> Column:
        """Return a struct with the most likely `language` of the full text and its posterior probability as `score`.

        Ties resolve to the first language. Some language always ranks highest, even for an unseen script, so the
        score is adjusted using a uniform background model with prior odds `unknown_odds`. If that model is more
        probable than all known languages combined, the score is divided by that ratio.

        Returns "und" with a score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        if unknown_odds <= 0:
            raise ValueError("unknown_odds must be above 0")
        uniform_model = np.full(
            (1, self.trie.n_pieces), -np.log(self.trie.n_pieces), np.float32
        )
        sc = SparkSession.active().sparkContext
        broadcast = sc.broadcast(
            (vars(self.trie), np.vstack([self.log_probabilities, uniform_model]))
        )
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        log_priors = self.log_priors

        @F.arrow_udf("language string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            rows = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            if len(rows) and len(log_priors):
                trie = PieceTrie(**broadcast.value[0])
                models = broadcast.value[1]
                log_lik = np.hstack(
                    [
                        _compute_log_likelihoods(words, trie, models)
                        for words in split_words(texts)
                    ]
                )[:, rows]
                best[rows], score[rows] = _select_best_language(
                    log_lik[:-1] + log_priors[:, None],
                    log_lik[-1] + np.log(unknown_odds),
                )
            return pa.StructArray.from_arrays(
                [labels.take(best), pa.array(score)], ["language", "score"]
            )

        # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice per text.
        return identify_language.asNondeterministic()(text)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.8,
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Keep documents whose predicted language scores at least `min_score`, preserving all columns.

    Null languages are filled with the prediction. Null texts, texts without letters and out-of-distribution texts
    are dropped. If the model has no languages, every text that contains a letter is kept.
    Duplicate rows are either all kept or all dropped.
    """
    if not model.languages:
        return docs.filter(column(text_col).rlike(r"\p{L}"))
    prediction_col = make_unique_column_name(docs, "prediction")
    language = F.col(prediction_col)["language"]
    score = F.col(prediction_col)["score"]
    predictions = docs.withColumn(prediction_col, model.predict(column(text_col)))
    identified = predictions.filter((language != UNDETERMINED) & (score >= min_score))
    return identified.withColumn(
        language_col, F.coalesce(column(language_col), language)
    ).drop(prediction_col)


def _get_default_vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a vocabulary, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _sample_per_language(
    labelled: DataFrame, hashes: DataFrame, sizes: dict[str, int], limit: int
) -> DataFrame:
    """Sample the `limit` texts with the smallest hashes per language, replacing each language with its index."""
    language_index = (
        F.array_position(F.lit(list(sizes)), F.col("language")).cast("int") - 1
    )
    # Hashes are uniform, so prefiltering to a few times the limit keeps the window partitions small.
    fraction = F.lit([(2 * limit + 100) / size for size in sizes.values()])[
        language_index
    ]
    rank = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    ranked = hashes.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).withColumn(
        "rank", rank
    )
    sampled = F.broadcast(ranked.filter(F.col("rank") <= limit).select("draw"))
    return (
        labelled.join(sampled, "draw", "left_semi")
        .select(language_index.alias("language"), "text")
        .distinct()
    )


def _split_batches_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            yield language, batch.filter(languages == language)


def _count_words(sample: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_batches_by_language(batches):
            for words in split_words(batch["text"]):
                n = np.bincount(words.word, minlength=len(words.vocabulary))
                yield pa.record_batch(
                    {
                        "language": np.full(len(n), language),
                        "word": words.vocabulary,
                        "n": n,
                    }
                )

    # Use an explicit partition count to prevent coalescing: the table is small, but each EM pass is expensive.
    counts = sample.mapInArrow(
        count_partition_words, "language int, word string, n long"
    )
    counts = counts.repartition(
        get_shuffle_partitions(sample.sparkSession), "language", "word"
    )
    return counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _iter_lattices(
    words: pa.Array, trie: PieceTrie, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slices_by_weight(
        pc.binary_length(words).to_numpy() + 2, _LATTICE_CELLS // n_models
    ):
        yield chunk, Lattice(words[chunk], trie)


def _compute_expected_piece_counts(
    words: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    broadcast = words.sparkSession.sparkContext.broadcast(
        (vars(trie), log_probabilities)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_trie = PieceTrie(**broadcast.value[0])
        models = broadcast.value[1]
        totals = np.zeros_like(models)
        for language, batch in _split_batches_by_language(batches):
            for chunk, lattice in _iter_lattices(batch["word"], local_trie, 1):
                totals[language] += lattice.expected_counts(
                    models[language], batch["n"].to_numpy()[chunk]
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "n": totals.flat[flat_indices]})

    sums = (
        words.mapInArrow(run_e_step, "cell long, n float")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(log_probabilities.shape)
    counts.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _select_best_language(
    log_probs: np.ndarray, unknown_log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best language index and score, given joint log probabilities of shape (languages, texts)."""
    max_log_probs = log_probs.max(axis=0)
    posterior = 1 / np.exp(log_probs - max_log_probs).sum(axis=0)
    return log_probs.argmax(axis=0), np.minimum(
        posterior, np.exp(np.minimum(max_log_probs - unknown_log_probs, 0))
    )


def _compute_log_likelihoods(
    words: WordBatch, trie: PieceTrie, models: np.ndarray
) -> np.ndarray:
    """Return log likelihoods of shape (languages, texts).

    Pieces never span whitespace, so a text's likelihood is the product of its word likelihoods.
    """
    per_word = np.zeros((len(models), len(words.vocabulary)), np.float32)
    for chunk, lattice in _iter_lattices(words.vocabulary, trie, len(models)):
        per_word[:, chunk] = lattice.log_likelihoods(models)
    return np.stack([words.sum_by_text(values) for values in per_word])
