"""Vectorized forward-backward algorithm that sums over all segmentations of a block of words in log space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vaultweave.llm.blocks import iter_blocks, lengths_to_offsets

# A lattice uses about 100 bytes of memory per input byte.
_MAX_LATTICE_BYTES = 256 << 10

# This byte never occurs in UTF-8 text, so no piece can span it.
_BOUNDARY = b"\xff"


class PieceTrie:
    """A byte-level trie of subword pieces, traversed from many positions at once. ``len(piece_bytes)`` means no match."""

    def __init__(self, piece_bytes: Sequence[bytes]) -> None:
        self.no_piece = len(piece_bytes)
        children: dict[int, int] = {}
        piece_id_by_node = {}
        for piece_id, piece in enumerate(piece_bytes):
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            piece_id_by_node[node] = piece_id
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, self.no_piece, np.int32)
        self._piece_at[list(piece_id_by_node)] = list(piece_id_by_node.values())

    def lattices(self, words: pa.Array) -> Iterator[Lattice]:
        """Yield a lattice for each consecutive block of ``words``."""
        return (
            Lattice(self, block) for block in iter_blocks(words, _MAX_LATTICE_BYTES)
        )

    def matches(self, text: np.ndarray) -> np.ndarray:
        """Return a table whose entry ``[k, p]`` is the id of the piece of ``k + 1`` bytes ending at ``text[p]``."""
        positions = np.flatnonzero(text != _BOUNDARY[0])
        nodes = np.zeros(len(positions), np.int64)
        table = []
        while len(positions):
            nodes = self._edges.get_indexer(nodes * 256 + text[positions]) + 1
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            table.append(np.full(len(text), self.no_piece, np.int32))
            table[-1][positions] = self._piece_at[nodes]
            positions += 1
        return np.array(table[:-1])


class Lattice:
    """The segmentation lattice of a block of words, each prefixed with a space. Every single byte must be a piece.

    A state is a byte offset into the words, and each word starts at the preceding boundary. ``weights`` holds
    the natural log probability of each piece.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self._pieces = trie.matches(
            np.frombuffer(
                (_BOUNDARY + b" ").join([b"", *word_bytes]) + _BOUNDARY, np.uint8
            )
        )
        self._lengths = pc.binary_length(words).to_numpy() + 1
        self._starts = lengths_to_offsets(self._lengths + 1)[:-1]
        self._ends = self._starts + self._lengths

    def __len__(self) -> int:
        return len(self._lengths)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        return self._sweep(np.append(weights, -np.inf), forward=True)[self._ends]

    def expected_uses(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        padded_weights = np.append(weights, -np.inf)
        log_alpha = self._sweep(padded_weights, forward=True)
        log_beta = self._sweep(padded_weights, forward=False)
        length_idx, ends = np.nonzero(self._pieces < len(weights))
        piece_ids = self._pieces[length_idx, ends]
        word_idx = np.repeat(np.arange(len(counts)), self._lengths + 1)[ends]
        posterior = np.exp(
            log_alpha[ends - length_idx - 1]
            + weights[piece_ids]
            + log_beta[ends]
            - log_alpha[self._ends][word_idx]
        )
        return np.bincount(piece_ids, posterior * counts[word_idx], len(weights))

    def _sweep(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Return each state's log-sum-exp over all paths from its word's start (forward) or to its end (backward)."""
        sort_idx = np.argsort(self._lengths, kind="stable")
        lengths = self._lengths[sort_idx]
        origins = (self._starts if forward else self._ends)[sort_idx]
        direction = 1 if forward else -1
        log_sums = np.zeros(self._pieces.shape[1])
        for step, num_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right"), start=1
        ):
            states = origins[num_finished:] + direction * step
            piece_lengths = np.arange(1, min(step, len(self._pieces)) + 1)[:, None]
            prev_states = states - direction * piece_lengths
            path_scores = (
                log_sums[prev_states]
                + weights[
                    self._pieces[piece_lengths - 1, states if forward else prev_states]
                ]
            )
            max_scores = path_scores.max(axis=0)
            log_sums[states] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_sums
