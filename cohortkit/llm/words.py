"""Arrow-based word tokenization, dictionary-encoded so that a model processes each distinct word once per batch."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortkit.llm.arrays import slices_by_weight

_TEXT_BYTES_PER_BATCH = 1 << 22
_MAX_WORD_LENGTH = 1000
_LONG_TOKEN_PATTERN = re.compile(rf"\S{{{_MAX_WORD_LENGTH}}}")


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of `n_texts` texts. Occurrence i is `vocabulary[word[i]]`, with text index `text[i]`.

    Words are split on whitespace, lowercased and stripped of non-letters. Non-letters inside a word,
    as in "l'eau", are replaced by a space. Long tokens are not truncated, but are split into
    words of up to 1,000 characters so that no single word can exhaust memory.
    """

    n_texts: int
    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per vocabulary entry, over the words of each text."""
        return np.bincount(self.text, word_values[self.word], self.n_texts)


def split_words(texts: pa.Array) -> Iterator[WordBatch]:
    """Yield a `WordBatch` for each consecutive slice of whole texts. Null texts have no words."""
    texts = texts.fill_null("")
    for batch_slice in slices_by_weight(
        pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
    ):
        tokens = _tokenize(texts[batch_slice])
        encoded_tokens = tokens.flatten().dictionary_encode()
        cleaned = _strip_non_letters(
            pc.utf8_lower(encoded_tokens.dictionary)
        ).dictionary_encode()
        word_idx = cleaned.indices.fill_null(-1).to_numpy()[
            encoded_tokens.indices.to_numpy()
        ]
        text_idx = pc.list_parent_indices(tokens).to_numpy()
        has_letters = word_idx >= 0
        yield WordBatch(
            len(tokens),
            cleaned.dictionary,
            text_idx[has_letters],
            word_idx[has_letters],
        )


def _tokenize(texts: pa.Array) -> pa.Array:
    tokens = pc.utf8_split_whitespace(texts)
    if pc.max(pc.binary_length(tokens.flatten())).as_py() <= _MAX_WORD_LENGTH:
        return tokens
    return pc.utf8_split_whitespace(
        pa.array(
            [_LONG_TOKEN_PATTERN.sub(r"\g<0> ", text) for text in texts.to_pylist()]
        )
    )


def _strip_non_letters(tokens: pa.Array) -> pa.Array:
    """Strip non-letters, returning null for tokens without letters. Alphabetic tokens skip the slower regex."""
    needs_cleaning = pc.invert(pc.utf8_is_alpha(tokens))
    letters = pc.utf8_trim(
        pc.replace_substring_regex(tokens.filter(needs_cleaning), r"[^\pL\pM]+", " "),
        " ",
    )
    return pc.replace_with_mask(
        tokens, needs_cleaning, pc.if_else(pc.equal(letters, ""), None, letters)
    )
