"""Subword lattices for computing a word's marginal probability over all segmentations."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from stratafold.llm.words import flatten_bytes, mark_run_starts

# Id of the empty piece, which serves as the end-of-text token.
END = 0


@dataclass(frozen=True)
class PieceModel:
    """A unigram model over byte strings. Every byte is a piece, so any text can be segmented."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> PieceModel:
        """Normalise weights. The end-of-text token and single bytes default to the minimum."""
        base_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        weights = dict.fromkeys(base_pieces, min(weights.values())) | weights
        values = np.array(list(weights.values()))
        return cls(tuple(weights), np.log(values / values.sum()))

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integer merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        are_ranks = all(score.is_integer() for score in scores)
        weights: dict[bytes, float] = defaultdict(float)
        for i, score in zip(ids, scores):
            piece = (
                model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            )
            weights[piece] += (
                1 / (1 + min(-score, len(model))) if are_ranks else math.exp(score)
            )
        return cls.of(weights)

    def reweighted(self, piece_counts: np.ndarray, prior_count: float) -> PieceModel:
        """Re-estimate probabilities, using this model as a prior of weight ``prior_count``."""
        weights = piece_counts + prior_count * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(weights / weights.sum()))

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability, with a space prepended."""
        return _Lattice(self, words).word_log_probs().astype(np.float64)

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count in ``words``, weighted by the word ``counts``."""
        return _Lattice(self, words).expected_uses(counts, len(self.pieces))

    def occurrences(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of each piece match that does not cross ``offsets``."""
        transitions, node_pieces = self._trie
        values = np.frombuffer(data, np.uint8)
        word_ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        starts = np.arange(len(values), dtype=np.int32)
        nodes = np.zeros(len(values), np.int64)
        matches = []
        for length in itertools.count(1):
            nodes = (
                transitions.get_indexer(nodes * 256 + values[starts + (length - 1)]) + 1
            )
            pieces = node_pieces[nodes]
            matches.append(
                (starts[pieces > 0], starts[pieces > 0] + length, pieces[pieces > 0])
            )
            is_active = (nodes > 0) & (starts + length < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
            if not len(starts):
                return tuple(map(np.concatenate, zip(*matches)))

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Transition keys (``256 * parent + byte``) of non-root nodes, and each node's piece id."""
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        node_pieces = np.zeros(len(transitions) + 1, np.int32)
        node_pieces[terminal_nodes] = np.arange(len(terminal_nodes))
        return pd.Index(np.array(list(transitions))), node_pieces


class _Lattice:
    """Concatenated lattices for a batch of words, with one edge per piece occurrence.

    Every path goes through the cut points, the positions no edge spans. The sections between them
    are independent, so the forward-backward passes process all sections at once, one byte per step.
    """

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        data, offsets = flatten_bytes(pc.binary_replace_slice(words, 0, 0, b" "))
        self.starts, self.ends, self.pieces = model.occurrences(data, offsets)
        self.weights = model.log_probs[self.pieces]
        self.n_words = len(words)
        self.n_places = len(data) + 1

        n_starts = np.bincount(self.starts + 1, minlength=self.n_places)
        self.is_cut = (
            np.cumsum(n_starts - np.bincount(self.ends, minlength=self.n_places)) == 0
        )
        self.cuts = np.flatnonzero(self.is_cut).astype(np.int32)
        self.section = np.cumsum(self.is_cut, dtype=np.int32)[self.starts] - 1
        self.word_of_section = np.searchsorted(offsets, self.cuts[1:]) - 1

    def word_log_probs(self) -> np.ndarray:
        return np.bincount(
            self.word_of_section, self._forward()[self.cuts[1:]], self.n_words
        )

    def expected_uses(self, counts: np.ndarray, n_pieces: int) -> np.ndarray:
        forward = self._forward()
        backward = self._sweep(
            self.ends, self.starts, self.cuts[self.section + 1] - self.starts
        )
        log_z = forward[self.cuts[1:]]
        forward[self.cuts] = backward[self.cuts] = 0
        log_posteriors = (
            forward[self.starts]
            + self.weights
            + backward[self.ends]
            - log_z[self.section]
        )
        edge_counts = (
            np.exp(log_posteriors) * counts[self.word_of_section][self.section]
        )
        return np.bincount(self.pieces, edge_counts, n_pieces)

    def _forward(self) -> np.ndarray:
        return self._sweep(self.starts, self.ends, self.ends - self.cuts[self.section])

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, steps: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from a cut point to each position."""
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        log_probs = np.full(self.n_places, -np.inf)
        step_starts = np.flatnonzero(mark_run_starts(steps[order]))
        for start, end in itertools.pairwise(np.r_[step_starts, len(order)]):
            edges = order[start:end]
            source_log_probs = np.where(
                self.is_cut[sources[edges]], 0, log_probs[sources[edges]]
            )
            np.logaddexp.at(
                log_probs, targets[edges], source_log_probs + self.weights[edges]
            )
        return log_probs
