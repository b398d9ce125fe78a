"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stormledger.llm import ragged
from stormledger.llm.batches import flatten_bytes

_WORD_BOUNDARY_MARKER = "▁"
_SPACE_BYTE = 0x20


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as byte strings, with their probabilities from the model file and a lookup trie.

    Every single byte is a piece, so any word can be segmented. The trie's root is node 0. ``branches`` holds
    ``parent * 256 + byte`` for the edge into each non-root node. ``endings`` holds the id of the piece that ends
    at each node, or -1.
    """

    pieces: list[bytes]
    probabilities: np.ndarray
    branches: pd.Index
    endings: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from pieces with positive weights. Missing single bytes get the minimum weight."""
        weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        transitions, piece_id_by_node = {}, {}
        for piece_id, piece in enumerate(weights):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_id_by_node[node] = piece_id
        endings = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )
        values = np.array(list(weights.values()))
        return cls(
            list(weights), values / values.sum(), pd.Index(list(transitions)), endings
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so the ranks
        are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
        pieces = (
            model.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for piece_id in piece_ids
        )
        return cls.of(dict(zip(pieces, weights.tolist())))


class Lattice:
    """A segmentation lattice with a node at each byte boundary of each word and an edge for each matching piece.

    Words are prefixed with a space, the vocabulary's word boundary marker. Edges are sorted by their end offset
    within the word, so each dynamic programming step is vectorized across all words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten_bytes(words)
        offsets, data = offsets + np.arange(len(offsets)), np.insert(
            data, offsets[:-1], _SPACE_BYTE
        )
        byte_word_ids = np.arange(len(words), dtype=np.int32).repeat(np.diff(offsets))
        remaining_bytes = offsets[byte_word_ids + 1] - np.arange(len(data))

        edges_by_length = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            length = len(edges_by_length) + 1
            nodes = (
                vocabulary.branches.get_indexer(nodes * 256 + data[starts + length - 1])
                + 1
            )
            piece_ids = vocabulary.endings[nodes]
            match_starts = starts[piece_ids >= 0].astype(np.int32)
            edges_by_length.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            can_extend = (nodes > 0) & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        starts, ends, piece_ids = map(np.concatenate, zip(*edges_by_length))
        edge_word_ids = byte_word_ids[starts]
        depths = ends - offsets[edge_word_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._words = edge_word_ids[order]
        self._pieces = piece_ids[order]
        self._sources, self._targets = (
            starts[order] + self._words,
            ends[order] + self._words,
        )
        self._levels = ragged.lengths_to_offsets(np.bincount(depths)[1:])
        node_offsets = offsets + np.arange(len(offsets))
        self._firsts = node_offsets[:-1]
        self._lasts = node_offsets[1:] - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all segmentations."""
        return self._recurse(log_probabilities[self._pieces], forward=True)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the segmentation posterior, weighted by ``word_counts``."""
        scores = log_probabilities[self._pieces]
        alpha = self._recurse(scores, forward=True)
        beta = self._recurse(scores, forward=False)
        posteriors = np.exp(
            alpha[self._sources]
            + scores
            + beta[self._targets]
            - alpha[self._lasts][self._words]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probabilities)
        )

    def _recurse(self, scores: np.ndarray, forward: bool) -> np.ndarray:
        """Return each node's log-sum-exp of path scores from its word's start (forward) or to its end (backward)."""
        origins, destinations = (
            (self._sources, self._targets)
            if forward
            else (self._targets, self._sources)
        )
        log_sums = np.full(self._lasts[-1] + 1, -np.inf)
        log_sums[self._firsts if forward else self._lasts] = 0
        for level in range(len(self._levels) - 1)[:: 1 if forward else -1]:
            edges = slice(self._levels[level], self._levels[level + 1])
            np.logaddexp.at(
                log_sums,
                destinations[edges],
                log_sums.take(origins[edges]) + scores[edges],
            )
        return log_sums
