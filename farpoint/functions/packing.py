"""Serialization of 64-bit matrices: `compressed` is optimized for writes, and `packed` for repeated reads."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_DICTIONARY_SIZE = 256


class PackedRow(NamedTuple):
    """A row of doubles, dictionary-encoded as values (`listed`) and indices (`places`).

    If `places` is None, `listed` holds either the full row or a single constant value.
    """

    listed: np.ndarray
    places: np.ndarray | None = None

    def expand(self, out: np.ndarray) -> None:
        """Decode the row into `out`."""
        if self.places is None:
            out[:] = self.listed
        else:
            self.listed.take(self.places, out=out, mode="wrap")


def compressed(bits: np.ndarray) -> bytes:
    """Compress the whole matrix with LZ4."""
    return pa.compress(bits.tobytes(), asbytes=True)


def decompress_matrix(data: pa.Buffer | bytes, shape: tuple[int, int]) -> np.ndarray:
    """Decompress a matrix serialized by `compressed`."""
    return np.frombuffer(
        pa.decompress(data, 8 * shape[0] * shape[1]), np.int64
    ).reshape(shape)


def packed(bits: np.ndarray) -> bytes:
    """Serialize a matrix as per-row value counts, values, and one-byte dictionary indices for low-cardinality rows."""
    values, indices = [], []
    for row, is_varying in zip(bits, (bits != bits[:, :1]).any(axis=1)):
        if not is_varying:
            values.append(row[:1])
        elif len((encoded := pa.array(row).dictionary_encode()).dictionary) <= min(
            _MAX_DICTIONARY_SIZE, len(row) // 2
        ):
            values.append(encoded.dictionary.to_numpy())
            indices.append(encoded.indices.to_numpy().astype(np.uint8))
        else:
            values.append(row)
    return b"".join(
        part.tobytes() for part in (np.int64([*map(len, values)]), *values, *indices)
    )


def read_packed_rows(
    data: pa.Buffer | bytes, shape: tuple[int, int]
) -> list[PackedRow]:
    """Return zero-copy views of the rows of a matrix serialized by `packed`."""
    ends = np.frombuffer(data, np.int64, shape[0]).cumsum().tolist()
    values = np.frombuffer(data, float, ends[-1], offset=8 * shape[0])
    indices = iter(
        np.frombuffer(data, np.uint8)[8 * (shape[0] + ends[-1]) :].reshape(-1, shape[1])
    )
    return [
        PackedRow(
            values[start:end], None if end - start in (1, shape[1]) else next(indices)
        )
        for start, end in zip([0, *ends], ends)
    ]


class PackedPoints:
    """Points stored as one packed row per feature. Indexing by array or slice decodes only the selected points."""

    def __init__(self, features: Sequence[PackedRow], n_points: int):
        self.features, self._n_points = features, n_points

    def __len__(self) -> int:
        return self._n_points

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        n_selected = len(
            range(self._n_points)[rows] if isinstance(rows, slice) else rows
        )
        columns = np.empty((len(self.features), n_selected))
        for (values, indices), out in zip(self.features if n_selected else (), columns):
            if indices is None:
                out[:] = values if len(values) == 1 else values[rows]
            else:
                PackedRow(values, indices[rows]).expand(out)
        return columns.T
