"""Executor-side text utilities: bounded-size Arrow batches, and tokenisation without a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.functions.columns import column

SLICE_BYTES = 2 * 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitise_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `range(start, start + length)` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total size of at most `limit` plus one item. Items are never split."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def byte_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about `SLICE_BYTES` over an array of strings, binary values or lists of 32-bit numbers.

    The Arrow and NumPy allocators each retain freed memory for the lifetime of the worker. That memory is
    released after the last slice so that peak usage does not accumulate across operators.
    """
    is_list = pa.types.is_list(values.type)
    sizes = (
        pc.list_value_length(values).to_numpy() * np.int64(4)
        if is_list
        else pc.binary_length(values).to_numpy()
    )
    yield from bounded_slices(sizes, SLICE_BYTES)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    values: Column, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `kernel` to a column without nulls, a few megabytes at a time.

    The UDF is marked non-deterministic only to prevent a filter on its result from re-evaluating it.
    """

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in byte_slices(batch):
                yield kernel(batch[batch_slice])

    return apply_kernel.asNondeterministic()(values)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets delimiting its values."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of `data`, with values delimited by `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `window_size` unsigned values."""
    hashes = np.full(max(len(values) - window_size + 1, 0), window_size, np.uint64)
    for shift in range(window_size):
        hashes += values[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Most repeat, so costly work runs on `distinct` and maps back via `index`."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one token list per text, dropping empty strings."""
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if non_empty.all() else tokens.filter(non_empty)
        ).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    def replaced_by(self, replacements: pa.ListArray) -> "Words":
        """Return the same texts with each distinct word replaced by its list of subtokens."""
        subtokens = Words.from_lists(replacements)
        lengths = np.diff(subtokens.offsets)[self.index]
        index = subtokens.index[run_positions(subtokens.offsets[self.index], lengths)]
        return Words(
            subtokens.distinct, index, lengths_to_offsets(lengths)[self.offsets]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values[self.index], self.offsets[:-1][non_empty], dtype=float
        )
        return sums
