"""Forward-backward sums over all segmentations of words into vocabulary pieces.

The computation is vectorised across words and advances one byte at a time. A long word, such as a sentence in a script
without spaces, is split into short chunks whose sums are combined, giving the same total without underflow or a long loop.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from farpoint.llm.texts import (
    bounded_slices,
    to_flat_bytes,
    lengths_to_offsets,
    run_positions,
)

# Chunk length, which is also the maximum piece length.
CHUNK_BYTES = 36
# Per-byte scale factor. It affects all segmentations equally and keeps a chunk's sums within double-precision range.
_BYTE_SCALE = 1e4
_LATTICE_CELLS = 1 << 20


class PieceTrie:
    """A vocabulary of byte strings, stored as a trie keyed on their reversed bytes. Node 0 is the root."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {p for p in pieces if 0 < len(p) <= CHUNK_BYTES}
            | {bytes([b]) for b in range(256)}
        )
        self.scales = _BYTE_SCALE ** np.array([len(piece) for piece in self.pieces])
        transitions, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def __len__(self) -> int:
        return len(self.pieces)

    def ending_at(
        self, data: np.ndarray, ends: np.ndarray, max_bytes: int
    ) -> Iterator[tuple]:
        """Match pieces ending at `ends`, yielding (length, matched ends, piece ids) per length up to `max_bytes`."""
        nodes = np.zeros_like(ends)
        for depth in range(max_bytes):
            nodes = self._steps.get_indexer(nodes * 256 + data[ends - depth]) + 1
            ends, nodes = ends[nodes > 0], nodes[nodes > 0]
            if not len(ends):
                return
            piece_ids = self._piece_at[nodes]
            yield depth + 1, ends[piece_ids >= 0], piece_ids[piece_ids >= 0]

    def overhangs(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """For each non-initial chunk, return the most bytes by which a piece ending in it overlaps the previous chunk."""
        max_overlap = np.zeros_like(starts)
        for depth in range(lengths.max(initial=0)):
            for length, ends, _ in self.ending_at(
                data, starts[lengths > depth] + depth, CHUNK_BYTES
            ):
                np.maximum.at(
                    max_overlap,
                    np.searchsorted(starts, ends - depth),
                    length - depth - 1,
                )
        return max_overlap


class Lattice:
    """A lattice of all piece matches in a batch of byte spans. A span's first piece must be longer than its overlap.

    A state is the position of the last byte consumed; all spans share one extra start state at position -1.
    """

    def __init__(
        self,
        trie: PieceTrie,
        data: np.ndarray,
        lengths: np.ndarray,
        overlaps: np.ndarray,
    ):
        self.starts = lengths_to_offsets(lengths)[:-1]
        self.n_states = len(data) + 1
        self.edges = []
        for depth in range(lengths.max(initial=0)):
            ends = self.starts[(overlaps <= depth) & (depth < lengths)] + depth
            for length, targets, piece_ids in trie.ending_at(data, ends, depth + 1):
                self.edges.append(
                    (
                        (
                            targets - length
                            if length <= depth
                            else np.full_like(targets, -1)
                        ),
                        targets,
                        piece_ids,
                    )
                )

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return each state's forward score: the product of piece weights, summed over all paths to that state."""
        alpha = np.zeros((self.n_states, *weights.shape[1:]))
        alpha[-1] = 1.0
        for sources, targets, piece_ids in self.edges:
            alpha[targets] = alpha.take(targets, 0) + alpha.take(
                sources, 0
            ) * weights.take(piece_ids, 0)
        return alpha

    def expected_counts(
        self, weights: np.ndarray, end_states: np.ndarray, n_paths: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given `n_paths` paths ending in each of `end_states`."""
        alpha = self.forward(weights)
        beta = np.zeros(self.n_states)
        counts = np.zeros(len(weights))
        beta[end_states] = n_paths / np.where(n_paths > 0, alpha[end_states], 1.0)
        for sources, targets, piece_ids in reversed(self.edges):
            edge_beta = weights[piece_ids] * beta[targets]
            beta[sources] += edge_beta
            np.add.at(counts, piece_ids, alpha[sources] * edge_beta)
        return counts


def _group_ids_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each item's group id and its position within that group."""
    return np.repeat(np.arange(len(counts)), counts), run_positions(
        np.zeros_like(counts), counts
    )


class Segmentations:
    """All segmentations of a batch of words, each prefixed with a space.

    A word has a chunk boundary every `CHUNK_BYTES` and at its end. Each boundary has a few nodes: the candidate positions
    of a segmentation's last split at or before it. A hop is an edge between nodes of consecutive boundaries, so each
    segmentation follows one path of hops, and a short word has one hop. `weights` are probabilities times `PieceTrie.scales`.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        self._pieces, (self._data, offsets) = trie, to_flat_bytes(
            pc.binary_replace_slice(words, 0, 0, " ")
        )
        word_ids, chunk_idx = _group_ids_and_positions(
            -(-np.diff(offsets) // CHUNK_BYTES) + 1
        )
        boundaries = np.minimum(
            offsets[word_ids] + CHUNK_BYTES * chunk_idx, offsets[word_ids + 1]
        )
        lengths = np.minimum(offsets[word_ids + 1] - boundaries, CHUNK_BYTES)

        is_interior = (chunk_idx > 0) & (lengths > 0)
        n_nodes = np.ones_like(boundaries)
        n_nodes[is_interior] += trie.overhangs(
            self._data, boundaries[is_interior], lengths[is_interior]
        )
        first_nodes, (boundary_ids, self._leads) = lengths_to_offsets(n_nodes)[
            :-1
        ], _group_ids_and_positions(n_nodes)
        self._positions, self._lengths = (
            boundaries[boundary_ids] - self._leads,
            lengths[boundary_ids] + self._leads,
        )
        self._entries = first_nodes[chunk_idx == 0]
        self._exits = first_nodes[lengths == 0]

        self._open = np.flatnonzero(self._lengths)
        next_boundary_ids = boundary_ids[self._open] + 1
        self._sources = np.repeat(self._open, n_nodes[next_boundary_ids])
        self._targets = run_positions(
            first_nodes[next_boundary_ids], n_nodes[next_boundary_ids]
        )
        self._words, hop_ranks = (
            word_ids[boundary_ids[self._sources]],
            chunk_idx[boundary_ids[self._sources]],
        )
        self._hops_by_rank = np.split(
            np.argsort(hop_ranks, kind="stable"), np.cumsum(np.bincount(hop_ranks))[:-1]
        )

    def _lattices(
        self, nodes: np.ndarray, n_models: int
    ) -> Iterator[tuple[Lattice, np.ndarray, np.ndarray]]:
        """Yield bounded-size lattices starting at `nodes`, each with its hops and their end states."""
        for batch_slice in bounded_slices(
            self._lengths[nodes], _LATTICE_CELLS // (n_models + 3)
        ):
            batch_nodes = nodes[batch_slice]
            data = self._data[
                run_positions(self._positions[batch_nodes], self._lengths[batch_nodes])
            ]
            lattice = Lattice(
                self._pieces, data, self._lengths[batch_nodes], self._leads[batch_nodes]
            )
            start, stop = np.searchsorted(self._sources, [batch_nodes, batch_nodes + 1])
            hops = run_positions(start, stop - start)
            shifts = np.repeat(
                lattice.starts - self._positions[batch_nodes], stop - start
            )
            yield lattice, hops, self._positions[self._targets[hops]] + shifts - 1

    def _log_hops(self, weights: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the log probability of the bytes spanned by each hop leaving `nodes`, and 0 for all other hops."""
        log_probs = np.zeros((len(self._sources), weights.shape[1]))
        for lattice, hops, end_states in self._lattices(nodes, weights.shape[1]):
            n_bytes = (
                self._positions[self._targets[hops]]
                - self._positions[self._sources[hops]]
            )
            with np.errstate(divide="ignore"):
                log_probs[hops] = np.log(
                    lattice.forward(weights)[end_states]
                ) - n_bytes[:, None] * np.log(_BYTE_SCALE)
        return log_probs

    def _chained(self, hop_log_probs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return the log probability of the word prefix before each node or, if `backward`, of the suffix after it."""
        from_nodes, to_nodes = (
            (self._targets, self._sources)
            if backward
            else (self._sources, self._targets)
        )
        log_probs = np.full((len(self._positions), hop_log_probs.shape[1]), -np.inf)
        log_probs[self._exits if backward else self._entries] = 0.0
        for hops in reversed(self._hops_by_rank) if backward else self._hops_by_rank:
            np.logaddexp.at(
                log_probs,
                to_nodes[hops],
                log_probs[from_nodes[hops]] + hop_log_probs[hops],
            )
        return log_probs

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (n_words, n_models), given weights of shape (n_pieces, n_models)."""
        return self._chained(self._log_hops(weights, self._open))[self._exits]

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece across the words, given the weights of a single model."""
        # A short word has only one hop, so its posterior is 1 and it does not need scoring.
        is_short = np.isin(self._open, self._entries[self._exits - self._entries == 1])
        hop_log_probs = self._log_hops(weights[:, None], self._open[~is_short])
        log_alpha = self._chained(hop_log_probs)
        log_beta = self._chained(hop_log_probs, backward=True)
        log_posterior = (
            log_alpha[self._sources]
            + hop_log_probs
            + log_beta[self._targets]
            - log_alpha[self._exits[self._words]]
        )
        n_paths = word_counts[self._words] * np.exp(log_posterior[:, 0])
        counts = np.zeros(len(weights))
        for lattice, hops, end_states in self._lattices(self._open, 1):
            counts += lattice.expected_counts(weights, end_states, n_paths[hops])
        return counts


def segment(
    trie: PieceTrie, words: pa.Array, n_models: int
) -> Iterator[tuple[slice, Segmentations]]:
    """Yield consecutive slices of `words` with their segmentations, each small enough to score with all models."""
    for batch_slice in bounded_slices(
        pc.binary_length(words).to_numpy() + 1, _LATTICE_CELLS // (n_models + 4)
    ):
        yield batch_slice, Segmentations(trie, words[batch_slice])
