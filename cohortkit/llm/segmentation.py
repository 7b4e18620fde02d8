"""Marginalisation over all segmentations of words into subword pieces from a fixed vocabulary."""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cohortkit.llm.arrays import flatten_to_bytes, concat_ranges, flag_run_starts


@dataclass(frozen=True)
class PieceTrie:
    """A byte-level trie of subword pieces. Node 0 is the root, and transition i leads to node i + 1.

    For each transition, `steps` holds 256 * node + byte, and `piece_of_step` the id of the piece it completes, or -1.
    """

    steps: pd.Index
    piece_of_step: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        """Build a trie from `pieces`, appending any missing single bytes so that every word can be segmented."""
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        transitions, piece_id_by_node = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_id_by_node[node] = piece_id
        piece_ids = np.array(
            [piece_id_by_node.get(node, -1) for node in transitions.values()], np.int32
        )
        return cls(pd.Index(list(transitions)), piece_ids, len(pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> "PieceTrie":
        """Load a vocabulary in tiktoken format: one base64-encoded piece and its rank per line."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )


class Lattice:
    """The segmentation lattice for a list of words, each prefixed with a space.

    Nodes are byte boundaries and edges are pieces. Each byte position is processed for all words at once.
    Log probabilities have one row per model and one column per piece.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = flatten_to_bytes(pc.utf8_replace_slice(words, 0, 0, " "))
        lengths = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(words)), lengths)
        byte_positions = concat_ranges(0 * lengths, lengths)
        is_word_end = np.append(byte_positions[1:] == 0, True)

        edges = []
        last_idx = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(last_idx):
            transition = trie.steps.get_indexer(256 * node + data[last_idx])
            last_idx = last_idx[transition >= 0]
            transition = transition[transition >= 0]
            piece_ids = trie.piece_of_step[transition]
            match_ends = last_idx[piece_ids >= 0]
            edges.append(
                (match_ends - len(edges), match_ends, piece_ids[piece_ids >= 0])
            )
            has_next_byte = ~is_word_end[last_idx]
            last_idx = last_idx[has_next_byte] + 1
            node = transition[has_next_byte] + 1
        first_idx, last_idx, self._piece = map(np.concatenate, zip(*edges))

        self._word = word_ids[first_idx]
        self._source, self._target = first_idx + self._word, last_idx + self._word + 1
        self._source_place = byte_positions[first_idx]
        self._target_place = byte_positions[last_idx] + 1
        self._first_node = offsets[:-1] + np.arange(len(words))
        self._last_node = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood per model and word over all segmentations, using the forward algorithm."""
        return self._sweep(
            self._source, self._target, self._target_place, log_probabilities
        )[:, self._last_node]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model, using the forward-backward algorithm."""
        model = log_probabilities[None]
        reverse_positions = self._source_place.max() - self._source_place
        [log_alpha] = self._sweep(self._source, self._target, self._target_place, model)
        [log_beta] = self._sweep(self._target, self._source, reverse_positions, model)
        edge_scores = (
            log_alpha[self._source]
            + log_probabilities[self._piece]
            + log_beta[self._target]
        )
        posteriors = np.exp(edge_scores - log_beta[self._first_node][self._word])
        return np.bincount(
            self._piece, posteriors * word_counts[self._word], len(log_probabilities)
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        level: np.ndarray,
        models: np.ndarray,
    ) -> np.ndarray:
        """Compute the log of the total probability of all paths to each node, processing edges in `level` order."""
        n_nodes = self._last_node[-1] + 1
        order = np.argsort(level * n_nodes + target)
        source = source[order]
        target = target[order]
        piece_ids = self._piece[order]
        bounds = np.append(np.flatnonzero(flag_run_starts(level[order])), len(order))
        is_new_target = flag_run_starts(target)
        node_scores = np.zeros((len(models), n_nodes))
        for edge_slice in map(slice, bounds[:-1], bounds[1:]):
            path_scores = node_scores.take(source[edge_slice], axis=1) + models.take(
                piece_ids[edge_slice], axis=1
            )
            run_starts = np.flatnonzero(is_new_target[edge_slice])
            node_scores[:, target[edge_slice][run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts, axis=1
            )
        return node_scores
