"""A size-partitioned MinHash index for containment search.

See Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (VLDB 2016). MinHash estimates Jaccard similarity,
which is a poor proxy for containment unless both set sizes are bounded. Items are therefore partitioned by size,
in powers of two, and each partition is queried with half-overlapping document windows of twice its size bound. A
quoted item fits entirely in one window, so the containment threshold becomes a Jaccard threshold that depends on
the partition but not on the document length.

An item shorter than a shingle shares no shingles with a longer document, and in scripts without spaces a quotation
may not align with word boundaries. Such items also get an exact phrase lookup, using document shingles of
matching width.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_row_indices,
    generate_seeds,
)
from haulbook.llm.kernels.shingles import (
    distinct_per_row,
    hash_shingles,
    hash_text_shingles,
    shingle_set,
    split_words,
)

_SMALLEST_BOUND = 4
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace ASCII punctuation with spaces, so reformatted quotations still match."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    normalised = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return binary_array(normalised, offsets).view(pa.large_string())


def min_matching_coordinates(
    similarity: float, permutations: int, miss_rate: float
) -> int:
    """Return the highest match count (at least 1) that keeps false negatives within `miss_rate` at `similarity`."""
    probabilities = (
        comb(permutations, k) * similarity**k * (1 - similarity) ** (permutations - k)
        for k in range(permutations)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(probabilities)))


@dataclass(frozen=True)
class _Partition:
    """Signatures of similarly sized items, as sorted (coordinate, value) keys with a value prefilter (`sieve`)."""

    keys: np.ndarray
    items: np.ndarray
    sieve: np.ndarray
    needed: int

    @classmethod
    def of(
        cls, items: np.ndarray, signatures: np.ndarray, min_matches: int
    ) -> "_Partition":
        keys = (np.arange(signatures.shape[1]) << 32 | signatures).ravel()
        order = np.argsort(keys)
        prefilter = np.zeros(2 ** (16 * len(keys)).bit_length(), bool)
        prefilter[signatures & len(prefilter) - 1] = True
        return cls(
            keys[order],
            np.repeat(items, signatures.shape[1])[order],
            prefilter,
            min_matches,
        )

    def candidates(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (signature row, item) pairs that match in at least `needed` coordinates."""
        prefilter_hits = np.flatnonzero(
            self.sieve.take(signatures & len(self.sieve) - 1)
        )
        rows, coordinates = np.divmod(prefilter_hits, signatures.shape[1])
        probe_keys = coordinates << 32 | signatures[rows, coordinates]
        hit_starts = np.searchsorted(self.keys, probe_keys)
        hit_counts = np.searchsorted(self.keys, probe_keys, side="right") - hit_starts
        pairs, match_counts = np.unique(
            np.repeat(rows, hit_counts) << 32
            | self.items[concat_ranges(hit_starts, hit_counts)],
            return_counts=True,
        )
        return np.divmod(pairs[match_counts >= self.needed], 2**32)


def _split_punctuation_and_unspaced(texts: pa.Array) -> pa.Array:
    """Pad punctuation marks and characters of unspaced scripts with spaces, so each becomes a separate word."""
    return pc.replace_substring_regex(texts, rf"[\p{{P}}{_UNSPACED_SCRIPTS}]", r" \0 ")


def _as_phrase(text: pa.Scalar) -> bytes:
    return b" %b " % b" ".join(text.as_py().encode().split())


class _PhraseIndex:
    """Exact phrase index for short or unspaced-script items, keyed by the width and hash of their first shingle."""

    def __init__(self, items: pa.Array, width: int):
        self._items = items
        word_counts = np.diff(split_words(items)[1])
        is_unspaced = pc.match_substring_regex(
            items, f"[{_UNSPACED_SCRIPTS}]"
        ).to_numpy(zero_copy_only=False)
        item_indices = np.flatnonzero(
            (word_counts > 0) & (word_counts < width) | is_unspaced
        )
        words, offsets = split_words(
            _split_punctuation_and_unspaced(items.take(item_indices))
        )
        widths = np.minimum(np.diff(offsets), width)
        self._openings: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for prefix_width in np.unique(widths).tolist():
            hashes, hash_offsets = hash_shingles(words, offsets, prefix_width)
            prefix_hashes = hashes[hash_offsets[:-1]][widths == prefix_width]
            order = np.argsort(prefix_hashes)
            self._openings[prefix_width] = (
                prefix_hashes[order],
                item_indices[widths == prefix_width][order],
            )

    def quoted_in(self, texts: pa.Array) -> set[tuple[int, int]]:
        """Return the (text index, item index) pairs where the text contains the item as an exact phrase."""
        if not self._openings:
            return set()
        texts = _split_punctuation_and_unspaced(texts)
        pairs = list(self._candidates(texts))
        items = np.unique(np.array([item for _, item in pairs], np.int64))
        item_phrases = dict(
            zip(
                items.tolist(),
                map(
                    _as_phrase, _split_punctuation_and_unspaced(self._items.take(items))
                ),
            )
        )
        text_phrases = {
            row: _as_phrase(texts[row]) for row in {row for row, _ in pairs}
        }
        return {
            (row, item)
            for row, item in pairs
            if item_phrases[item] in text_phrases[row]
        }

    def _candidates(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        words = split_words(texts)
        for width, (prefix_hashes, items) in self._openings.items():
            hashes, offsets = hash_shingles(*words, width)
            insertion_points = np.searchsorted(prefix_hashes, hashes)
            matches = np.flatnonzero(
                prefix_hashes.take(insertion_points, mode="clip") == hashes
            )
            rows, hit_starts = np.divmod(
                np.unique(
                    find_row_indices(offsets, matches) << 32 | insertion_points[matches]
                ),
                2**32,
            )
            hit_counts = (
                np.searchsorted(prefix_hashes, prefix_hashes[hit_starts], side="right")
                - hit_starts
            )
            yield from zip(
                np.repeat(rows, hit_counts).tolist(),
                items[concat_ranges(hit_starts, hit_counts)].tolist(),
            )


class ContainmentIndex:
    """Finds items that have at least `threshold` of their distinct shingles contained in a text."""

    def __init__(
        self,
        items: pa.Array,
        width: int,
        threshold: float,
        permutations: int,
        miss_rate: float,
    ):
        self._width, self._threshold = width, threshold
        self._multipliers = generate_seeds(permutations).astype(np.uint32) | 1
        self._items = normalise_texts(items)
        self._phrases = _PhraseIndex(self._items, width)
        hashes, offsets = distinct_per_row(*hash_text_shingles(self._items, width))
        sizes = np.diff(offsets)
        bounds = 2 ** np.ceil(np.log2(np.maximum(sizes, _SMALLEST_BOUND))).astype(
            np.int64
        )
        self._partitions: dict[int, _Partition] = {}
        for bound in np.unique(bounds[sizes > 0]).tolist():
            item_indices = np.flatnonzero((bounds == bound) & (sizes > 0))
            min_size = int(sizes[item_indices].min())
            similarity = threshold * min_size / (2 * bound + (1 - threshold) * min_size)
            signatures = self._signatures(
                hashes, offsets[item_indices], offsets[item_indices + 1], bound
            )
            min_matches = min_matching_coordinates(similarity, permutations, miss_rate)
            self._partitions[bound] = _Partition.of(
                item_indices, signatures, min_matches
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, exact containment) for each match."""
        texts = normalise_texts(texts)
        phrase_matches = self._phrases.quoted_in(texts)
        yield from ((row, item, 1.0) for row, item in sorted(phrase_matches))
        for row, pairs in groupby(
            sorted(set(self._candidates(texts)) - phrase_matches), key=itemgetter(0)
        ):
            text_shingles = shingle_set(texts[row].as_py(), self._width)
            for _, item in pairs:
                item_shingles = shingle_set(self._items[item].as_py(), self._width)
                containment = len(item_shingles & text_shingles) / len(item_shingles)
                if containment >= self._threshold:
                    yield row, item, containment

    def _candidates(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield candidate (text index, item index) pairs.

        Each window spans two adjacent blocks, and every second window is reused as a block for the next partition.
        """
        if not self._partitions:
            return
        hashes, offsets = hash_text_shingles(texts, self._width)
        bound = min(self._partitions)
        block_counts = -(-np.diff(offsets) // bound)
        rows = offsets_to_row_indices(lengths_to_offsets(block_counts))
        positions = concat_ranges(0, block_counts)
        blocks = self._signatures(
            hashes, offsets[rows] + positions * bound, offsets[rows + 1], bound
        )
        while len(blocks) and bound <= max(self._partitions):
            next_indices = np.arange(len(blocks)) + np.append(positions[1:] > 0, False)
            windows = np.minimum(blocks, blocks[next_indices])
            if bound in self._partitions:
                window_indices, item_indices = self._partitions[bound].candidates(
                    windows
                )
                yield from zip(rows[window_indices].tolist(), item_indices.tolist())
            is_even = positions % 2 == 0
            blocks = windows[is_even]
            rows = rows[is_even]
            positions = positions[is_even] // 2
            bound = 2 * bound

    def _signatures(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute a MinHash signature over at most the first `size` hashes of each [start, end) range."""
        block_hashes = hashes.astype(np.uint32)[
            np.minimum(np.add.outer(np.arange(size), starts), ends - 1)
        ]
        return np.stack(
            [
                (block_hashes * multiplier).min(axis=0)
                for multiplier in self._multipliers
            ]
        ).T.copy()
