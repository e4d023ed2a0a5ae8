"""Vectorised byte-pair encoding (BPE) merges on contiguous arrays.

Each short word is stored as a row of token ids and a row of merge ranks for adjacent pairs. Each step merges the
lowest-ranked pair and recomputes the two neighbouring ranks. Words with the same token count are batched into one
matrix, so a step processes thousands of words. After a merge, a word moves to the matrix with one fewer column.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from farpoint.llm.texts import lengths_to_offsets

# Scanning is quadratic in word length, so longer words use a heap to find the minimum rank. Results are identical.
SHORT_WORD_PARTS = 128


def _drop_one_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return `matrix` with the element at `columns[i]` removed from each row `i`."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )


class MergeTable:
    """BPE merge rules in rank order, each mapping a pair of token ids to the merged token id."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        self._pairs = pd.Index(
            np.array([left << 32 | right for left, right in merges], np.int64)
        )
        self._merged = np.array(list(merges.values()), np.int32)
        self._never = len(merges)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)
        return np.where(ranks < 0, self._never, ranks).astype(np.int32)

    def _merge_short(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, token matrix) for fully merged short words, grouped by final token count."""
        lengths = np.diff(offsets)
        max_len = lengths[lengths <= SHORT_WORD_PARTS].max(initial=1)
        word_idx, tokens, ranks = (
            np.empty(0, int),
            np.empty((0, max_len), np.int32),
            np.empty((0, max_len - 1), np.int32),
        )
        for width in range(max_len, 0, -1):
            new_word_idx = np.flatnonzero(lengths == width)
            new_tokens = token_ids[offsets[new_word_idx, None] + np.arange(width)]
            word_idx, tokens = np.concatenate([word_idx, new_word_idx]), np.concatenate(
                [tokens, new_tokens]
            )
            if width == 1:
                break
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_idx)), pos]
            done = min_ranks == self._never
            yield word_idx[done], tokens[done]
            word_idx, tokens, ranks, pos, min_ranks = (
                arr[~done] for arr in (word_idx, tokens, ranks, pos, min_ranks)
            )

            tokens, ranks = _drop_one_per_row(tokens, pos), _drop_one_per_row(
                ranks, pos
            )
            tokens[np.arange(len(word_idx)), pos] = self._merged[min_ranks]
            for cols in (pos - 1, pos):
                rows = np.flatnonzero((cols >= 0) & (cols < width - 2))
                ranks[rows, cols[rows]] = self._ranks(
                    tokens[rows, cols[rows]], tokens[rows, cols[rows] + 1]
                )
        yield word_idx, tokens

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, tokens: list[int]) -> list[int]:
        n = len(tokens)
        prev_pos = list(range(-1, n))
        next_pos = list(range(1, n + 1))

        def get_rank(pos: int) -> int:
            if pos < 0 or next_pos[pos] == n:
                return self._never
            return self._rank_by_pair.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], self._never
            )

        ranks = [get_rank(pos) for pos in range(n)]
        heap = sorted(zip(ranks, range(n)))
        while heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                int(self._merged[rank]),
                -1,
                self._never,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for pair_pos in (prev_pos[pos], pos):
                if pair_pos >= 0:
                    ranks[pair_pos] = get_rank(pair_pos)
                    heapq.heappush(heap, (ranks[pair_pos], pair_pos))
        return [token for token in tokens if token >= 0]

    def apply(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each word delimited by `offsets`, and return the merged tokens and new offsets.

        When ranks tie, the leftmost pair is merged first.
        """
        output = np.full(len(token_ids), -1, np.int32)
        for word_idx, tokens in self._merge_short(token_ids, offsets):
            output[offsets[word_idx, None] + np.arange(tokens.shape[1])] = tokens
        for i in np.flatnonzero(np.diff(offsets) > SHORT_WORD_PARTS):
            tokens = self._merge_long(token_ids[offsets[i] : offsets[i + 1]].tolist())
            output[offsets[i] : offsets[i] + len(tokens)] = tokens
        return output[output >= 0], lengths_to_offsets(output >= 0)[offsets]
