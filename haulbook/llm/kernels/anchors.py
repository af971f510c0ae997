"""Minimizer anchors: keys that depend only on a window's content but are usually shared by adjacent windows.

See Roberts et al., "Reducing storage requirements for biological sequence comparison" (Bioinformatics, 2004).
"""

from typing import NamedTuple

import numpy as np

from haulbook.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    WORD_BYTES,
    ByteWindows,
    run_start_mask,
    find_row_indices,
    mix64,
)

MAX_RUN_LENGTH = 4096
_SCAN_BYTES = 2**16


class AnchorRuns(NamedTuple):
    """Runs of `count` consecutive windows of a text that share an anchor, beginning at offset `start`."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int, seed: int
) -> AnchorRuns:
    """Group all sliding windows of `length` bytes into runs of at most MAX_RUN_LENGTH that share an anchor.

    A window's anchor is the minimum hash of its substrings of `anchor_length` bytes. `recurs` is set
    if the anchor may occur at multiple positions in the run, as in periodic text.
    """
    window_count = max(len(data) - length + 1, 0)
    boundaries = np.union1d(offsets, offsets - length + 1)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for scan_start in range(0, window_count, _SCAN_BYTES):
        hashes = _hash_substrings(
            data[scan_start : scan_start + _SCAN_BYTES + length - 1],
            anchor_length,
            seed,
        )
        min_positions = _sliding_argmin(hashes, length - anchor_length + 1)
        is_start = run_start_mask(min_positions)
        is_start[
            boundaries[
                (boundaries >= scan_start) & (boundaries < scan_start + len(is_start))
            ]
            - scan_start
        ] = True
        starts.append(scan_start + np.flatnonzero(is_start))
        anchors.append(hashes[min_positions[is_start]])

    start, anchor = np.concatenate(starts), np.concatenate(anchors).view(np.int64)
    row, count = find_row_indices(offsets, start), np.diff(start, append=window_count)
    in_bounds = start + length <= offsets[row + 1]
    row, start, count, anchor = (
        values[in_bounds] for values in (row, start - offsets[row], count, anchor)
    )
    run_starts = np.flatnonzero(run_start_mask(row, anchor, start // MAX_RUN_LENGTH))
    recurs = np.diff(run_starts, append=len(row)) > 1
    return AnchorRuns(
        row[run_starts],
        start[run_starts],
        np.add.reduceat(count, run_starts),
        anchor[run_starts],
        recurs,
    )


def _hash_substrings(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    span = min(width, WORD_BYTES)
    hashes = ByteWindows(data).read(slice(len(data) - span + 1), span) + np.uint64(seed)
    while span < width:
        step = min(span, width - span)
        prefix_hashes = hashes[:-step] * GOLDEN_GAMMA
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * GOLDEN_GAMMA + hashes[step:]
        span += step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the leftmost position of each window's minimum hash. Positions are packed into the hashes' low bits."""
    position_mask = np.uint64(2 ** (_SCAN_BYTES + window_size).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & position_mask).view(np.int64)
