"""Fast similarity sketches and LSH banding.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). Two sketches match in a coordinate
with probability equal to the Jaccard similarity, and the match count satisfies the same Chernoff bounds as
independent MinHash. A set of n elements costs O(n + t log t) hashes for t coordinates instead of n * t.
"""

import numpy as np

from haulbook.llm.kernels.arrays import offsets_to_row_indices, mix64, generate_seeds

EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 40


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of `n_bins` coordinates for each set. Only empty sets have EMPTY coordinates.

    Each of the first `n_bins` passes hashes every element to a bin, and a bin keeps the minimum value from the
    earliest pass that hit it. Each later pass assigns all elements to a single bin, which guarantees that every
    bin is filled. A set is skipped once all its bins are filled.
    """
    sketches = np.full((len(offsets) - 1, n_bins), EMPTY)
    rows = offsets_to_row_indices(offsets)
    is_active = np.diff(offsets) > 0
    for pass_index, seed in enumerate(generate_seeds(2 * n_bins)):
        if len(elements) == 0:
            break
        hashes = mix64(elements ^ seed)
        hashed_bin = ((hashes >> _VALUE_BITS) * n_bins >> 64 - _VALUE_BITS).view(
            np.int64
        )
        values = hashes & 2**_VALUE_BITS - 1 | pass_index << _VALUE_BITS
        np.minimum.at(
            sketches.ravel(),
            rows * n_bins
            + (hashed_bin if pass_index < n_bins else pass_index - n_bins),
            values,
        )
        is_active[is_active] = sketches[is_active].max(axis=1) == EMPTY
        element_mask = is_active[rows]
        elements = elements[element_mask]
        rows = rows[element_mask]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each sketch's `n_bands` equal-sized bands to signed 64-bit keys. Different bands share no keys."""
    keys = generate_seeds(n_bands)
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys ^ coordinates)
    return keys.view(np.int64)
