"""Helpers for ragged arrays, stored as flat values plus row `offsets` that start at 0."""

import numpy as np
import pyarrow as pa

WORD_BYTES = 8

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_seeds(count: int) -> np.ndarray:
    """Return the first `count` values of a fixed pseudo-random sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each of the given positions in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and flat start and end offsets of each maximal run of true values within a row."""
    boundaries = np.union1d(np.flatnonzero(run_start_mask(mask)), offsets)
    starts, ends = boundaries[:-1], boundaries[1:]
    is_marked = mask[starts]
    return (
        find_row_indices(offsets, starts[is_marked]),
        starts[is_marked],
        ends[is_marked],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array, which must not contain nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(texts) + 1, texts.offset * WORD_BYTES
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return list_array(matrix.ravel(), np.arange(n_rows + 1) * width)


class ByteWindows:
    """Reads up to eight bytes at any offset as a big-endian integer, preserving lexicographic order."""

    def __init__(self, data: np.ndarray, padding: int = 0):
        padded = np.concatenate((data, np.zeros(padding + WORD_BYTES, np.uint8)))
        self._words = np.ndarray(
            len(data) + padding, ">u8", padded, strides=(1,)
        ).astype(np.uint64)

    def read(self, positions: np.ndarray | slice, width: int) -> np.ndarray:
        words = self._words[positions]
        return words if width >= WORD_BYTES else words >> 8 * (WORD_BYTES - width)
