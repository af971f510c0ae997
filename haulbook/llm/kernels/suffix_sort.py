"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (Theoretical Computer Science, 2007).
Only a sample of the suffixes is ranked in advance. Any two suffixes reach sample positions after a common
shift of fewer than PERIOD bytes, so comparing two ranks breaks a tie of any length. The suffix array is then
produced one bucket at a time and is never fully held in memory.
"""

from collections.abc import Iterator

import numpy as np

from haulbook.llm.kernels.arrays import WORD_BYTES, ByteWindows, run_start_mask

# A perfect difference cover: every remainder modulo PERIOD is the difference of two of its members.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_SLOT = np.searchsorted(COVER, np.arange(PERIOD))
_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None, :] & _SAMPLED_AFTER[None, :, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of a text by their first `depth` bytes. Every suffix must be at least that long."""

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        self._text = ByteWindows(text, padding=depth + PERIOD)
        # Ranks cover only the bytes that remain within `depth` after the maximum shift.
        self._ranked_bytes = depth - (PERIOD - 1)
        self._ranks = self._rank_sample(len(text)) if depth > PERIOD else None
        self._random = np.random.default_rng(0)

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 2**15
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield suffix array buckets in order, each with a mask of suffixes that differ from their predecessor."""
        if len(starts) == 0:
            return
        prefixes = self._text.read(starts, self._depth)
        splitters = np.sort(prefixes)[bucket_size::bucket_size]
        bucket_ids = np.searchsorted(splitters, prefixes, side="right")
        for bucket_id in range(len(splitters) + 1):
            suffixes = starts[bucket_ids == bucket_id]
            if len(suffixes):
                suffixes, is_group_start = self._sort_by_bytes(
                    suffixes, min(self._depth, PERIOD)
                )
                if self._ranks is not None:
                    self._resolve_long_ties(suffixes, is_group_start)
                yield suffixes, is_group_start

    def _sort_by_bytes(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._text.read(starts, width)
        order = np.argsort(prefixes)
        suffixes = starts[order]
        is_group_start = run_start_mask(prefixes[order])
        for offset in range(WORD_BYTES, width, WORD_BYTES):
            _sort_ties(
                suffixes,
                is_group_start,
                self._text.read(suffixes + offset, width - offset),
            )
        return suffixes, is_group_start

    def _rank_sample(self, text_length: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, stepping in whole periods to stay on sample positions."""
        sample = np.add.outer(np.arange(0, text_length, PERIOD), COVER).ravel()
        prefix_length = min(self._ranked_bytes, PERIOD + self._ranked_bytes % PERIOD)
        suffixes, is_group_start = self._sort_by_bytes(sample, prefix_length)
        slots = _sample_slot(suffixes)
        ranks = np.zeros(len(sample) + len(COVER) * (self._depth // PERIOD), np.int32)
        ranks[slots] = np.cumsum(is_group_start)
        while prefix_length < self._ranked_bytes:
            periods = min(prefix_length, self._ranked_bytes - prefix_length) // PERIOD
            _sort_ties(slots, is_group_start, ranks[slots + periods * len(COVER)])
            ranks[slots] = np.cumsum(is_group_start)
            prefix_length += periods * PERIOD
        return ranks

    def _resolve_long_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> None:
        """Sort all groups tied on their first PERIOD bytes in place, using a vectorized three-way quicksort."""
        positions = np.flatnonzero(tie_mask(is_group_start))
        while len(positions):
            tied_suffixes = suffixes[positions]
            group_starts = np.flatnonzero(is_group_start[positions])
            group_sizes = np.diff(group_starts, append=len(positions))
            pivots = tied_suffixes[group_starts + self._random.integers(group_sizes)]
            comparison = self._compare(tied_suffixes, np.repeat(pivots, group_sizes))
            partition_ids = 3 * np.repeat(group_starts, group_sizes) + comparison
            order = np.argsort(partition_ids, kind="stable")
            suffixes[positions], is_group_start[positions] = tied_suffixes[
                order
            ], run_start_mask(partition_ids[order])
            positions = positions[comparison[order] != 0]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for each pair, comparing sample ranks and then trailing bytes the ranks may not cover."""
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        comparison = np.sign(
            self._ranks[_sample_slot(left + shift)]
            - self._ranks[_sample_slot(right + shift)]
        )
        ties = np.flatnonzero((comparison == 0) & (left != right))
        for offset in range(self._ranked_bytes, self._depth, WORD_BYTES):
            left_words, right_words = (
                self._text.read(starts[ties] + offset, self._depth - offset)
                for starts in (left, right)
            )
            comparison[ties] = (left_words > right_words).astype(np.int8) - (
                left_words < right_words
            )
            ties = ties[left_words == right_words]
        return comparison


def tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted suffixes that are tied with an adjacent suffix."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _sample_slot(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + _SLOT[positions - periods * PERIOD]


def _sort_ties(items: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray) -> None:
    """Sort each group of tied items in place by a secondary key, skipping groups whose keys are all equal."""
    key_changed = run_start_mask(keys) & ~is_group_start
    if not key_changed.any():
        return
    group_ids = np.cumsum(is_group_start)
    needs_sort = np.zeros(group_ids[-1] + 1, bool)
    needs_sort[group_ids[key_changed]] = True
    positions = np.flatnonzero(needs_sort[group_ids])
    key_order = positions[np.argsort(keys[positions])]
    # Sorting the group id and key rank packed into one integer is several times faster than a stable sort.
    order = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(positions))) & 0xFFFFFFFF
    ]
    items[positions] = items[order]
    is_group_start[positions] |= run_start_mask(keys[order])
