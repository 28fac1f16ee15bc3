"""Conversions between Arrow batches and NumPy arrays, and vectorized byte hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class Texts(NamedTuple):
    """Texts in a contiguous byte buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Nulls become empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of the maximal runs of true values in a byte mask, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def portions(
        self, chunk_bytes: int = 1 << 19, max_texts: int = 1 << 10
    ) -> Iterator["Texts"]:
        """Yield whole texts in order, in chunks of about ``chunk_bytes`` bytes that fit in the CPU cache."""
        is_chunk_start = run_start_mask(self.bounds[:-1] // chunk_bytes)
        is_chunk_start[::max_texts] = True
        for start, stop in pairwise(
            [*np.flatnonzero(is_chunk_start), len(is_chunk_start)]
        ):
            offsets = self.bounds[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def in_range(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive ASCII range."""
    return (data >= ord(min_char)) & (data <= ord(max_char))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``0, 1, ..., length - 1`` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by slicing ``data`` at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        pending = [combined.slice(last_key_start)]
        if last_key_start:
            yield combined.slice(0, last_key_start)
    yield from pending


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses its workers, which would otherwise stay at peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * concat_ranges(chunk_counts)
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(np.uint64)
    chunks = sliding_byte_view(data, "<u8")[chunk_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return mix(
        np.add.reduceat(
            mix(chunks + remaining_bytes * np.uint64(_GOLDEN)),
            lengths_to_offsets(chunk_counts)[:-1],
        )
    )


def rolling_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each full sliding window of ``window_size`` bytes (at least 8)."""
    hashes = mix(sliding_byte_view(data, "<u8")[: len(data) - 7])
    hashed_bytes = 8
    while hashed_bytes < window_size:
        step = min(hashed_bytes, window_size - hashed_bytes)
        hashes = hashes[:-step] * np.uint64(_FIRST) + hashes[step:]
        hashes ^= hashes >> 29
        hashed_bytes += step
    return hashes
