"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction; a unit vector passes it if their dot product exceeds a fixed threshold, the cap height. A
code's directions are the Cartesian product of the random codewords for each block of coordinates, so a few thousand
short dot products are enough to enumerate every matching filter among billions.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_DIMENSIONS = 4096
_MIN_DIMENSIONS = 64
_BLOCKS = 3
_MIN_WORDS, _MAX_WORDS = 40, 4096
# A vector's matching filters within one code are highly correlated, so many selective codes beat a few permissive ones.
_FILTERS_PER_CODE = 0.25
_VECTORS_PER_FILTER = 0.01
_TRIAL_PAIRS, _TRIAL_CODES = 2000, 24
_MAX_CODES = 4096
_SCORES_PER_STEP = 1 << 18


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cap_height(fraction: float, dimensions: int) -> float:
    """Return the dot product threshold for a spherical cap that covers `fraction` of the unit sphere."""
    heights = np.linspace(1.0, 0.0, 20_001)
    area = np.cumsum((1.0 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(area, 2 * fraction * area[-1])])


@dataclass(frozen=True)
class ProductCode:
    """Random product code in which `words[block]` holds the codewords for the coordinates in `coordinates[block]`."""

    coordinates: np.ndarray
    words: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, n_words: int, rng: np.random.Generator
    ) -> "ProductCode":
        codewords = _l2_normalise(
            rng.standard_normal((_BLOCKS, n_words, dimensions // _BLOCKS))
        ) / math.sqrt(_BLOCKS)
        return cls(
            rng.permutation(dimensions).reshape(_BLOCKS, -1),
            codewords.astype(np.float32),
        )

    def list_decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and direction ids of all pairs whose dot product is at least `height`.

        A partial candidate is pruned if it cannot reach `height` even with the best codewords of the remaining blocks.
        """
        scores = self.words @ vectors.T[self.coordinates]
        max_scores = scores.max(axis=1)
        rows = np.flatnonzero(max_scores.sum(axis=0) >= height)
        directions = np.zeros_like(rows)
        slack = max_scores[:, rows].sum(axis=0) - height
        for block_scores, block_max in zip(scores, max_scores):
            remaining_slack = slack[:, None] - (
                block_max[rows, None] - block_scores.T[rows]
            )
            idx, word = np.nonzero(remaining_slack >= 0)
            rows = rows[idx]
            directions = directions[idx] * len(block_scores) + word
            slack = remaining_slack[idx, word]
        return rows, directions


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes that share one random rotation. Tasks regenerate the codes from the seed."""

    rotation: np.ndarray
    n_words: int
    n_codes: int
    height: float
    seed: int

    @classmethod
    def design(
        cls,
        n_vectors: int,
        dimensions: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "CapFilters":
        """Build filters with enough directions to limit random collisions and enough codes for `recall` at `min_cosine`.

        The rotation makes collision probability depend only on the angle between two vectors, so the per-code
        probability is estimated from random pairs.
        """
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors may have at most {MAX_DIMENSIONS} components, not {dimensions}"
            )
        dimensions = _BLOCKS * math.ceil(max(dimensions, _MIN_DIMENSIONS) / _BLOCKS)
        target_words = (n_vectors * _FILTERS_PER_CODE / _VECTORS_PER_FILTER) ** (
            1 / _BLOCKS
        )
        n_words = min(max(math.ceil(target_words), _MIN_WORDS), _MAX_WORDS)
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(
            rng.standard_normal((dimensions, dimensions), np.float32)
        ).Q
        height = cap_height(_FILTERS_PER_CODE / n_words**_BLOCKS, dimensions)
        trial = cls(rotation, n_words, _TRIAL_CODES, height, seed)

        anchors, noise = _l2_normalise(
            rng.standard_normal((2, _TRIAL_PAIRS, dimensions), np.float32)
        )
        orthogonal = _l2_normalise(
            noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = min_cosine * anchors + math.sqrt(1.0 - min_cosine**2) * orthogonal
        collisions = set(zip(*trial.passed(anchors))) & set(
            zip(*trial.passed(neighbours))
        )
        hit_rate = len(
            {(row, filter_id % _TRIAL_CODES) for row, filter_id in collisions}
        ) / (_TRIAL_PAIRS * _TRIAL_CODES)
        if (1.0 - hit_rate) ** _MAX_CODES > 1.0 - recall:
            raise ValueError(
                f"a recall of {recall} at a cosine of {min_cosine} would take over {_MAX_CODES} codes"
            )
        return replace(
            trial, n_codes=math.ceil(math.log(1.0 - recall) / math.log(1.0 - hit_rate))
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every vector-filter match. Shorter vectors are zero-padded."""
        rotated = np.asfortranarray(
            unit_vectors.astype(np.float32) @ self.rotation[: unit_vectors.shape[1]]
        )
        rows = []
        filter_ids = []
        batch_size = _SCORES_PER_STEP // self.n_words
        for code_id in range(self.n_codes):
            code = ProductCode.draw(
                len(self.rotation),
                self.n_words,
                np.random.default_rng([self.seed, code_id + 1]),
            )
            for start in range(0, len(unit_vectors), batch_size):
                matched_rows, directions = code.list_decode(
                    rotated[start : start + batch_size], self.height
                )
                rows.append(start + matched_rows)
                filter_ids.append(directions * self.n_codes + code_id)
        return np.concatenate(rows), np.concatenate(filter_ids)
