"""Document-level text statistics, transformed to be approximately normally distributed.

Line lengths and ordinary punctuation are excluded because they reflect the extraction method, not text quality.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.kernels.arrays import (
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from haulbook.llm.kernels.shingles import distinct_per_row, hash_shingles, split_words

STATISTICS = (
    "words",
    "bytes_per_word",
    "brevity",
    "capitals",
    "digits",
    "symbols",
    "short_words",
    "doubled_words",
    "repeated_trigrams",
)

# ASCII character classes to count.
_CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            index
            for index, members in enumerate(_CHARACTERS.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_LETTERS = 3
# Smoothing terms added to ratio denominators, so that one unusual character cannot dominate a short text.
_PRIOR_BYTES, _PRIOR_WORDS = 100, 15


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of STATISTICS per text, applying a log transform to sizes and an arcsine square root to ratios."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = {
        name: np.diff(np.searchsorted(np.flatnonzero(byte_classes == index), offsets))
        for index, name in enumerate(_CHARACTERS, 1)
    }
    words, word_offsets = split_words(texts)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    is_short = pc.and_(
        pc.utf8_is_alpha(vocabulary),
        pc.less_equal(pc.utf8_length(vocabulary), _SHORT_WORD_LETTERS),
    )
    trigrams, trigram_offsets = hash_shingles(words, word_offsets, 3)
    _, distinct_offsets = distinct_per_row(trigrams, trigram_offsets)
    n_bytes = np.diff(offsets)
    n_words = np.diff(word_offsets)

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return _arcsine_sqrt_ratio(
            np.diff(lengths_to_offsets(mask)[word_offsets]), n_words + _PRIOR_WORDS
        )

    stats = {
        name: _arcsine_sqrt_ratio(count, n_bytes + _PRIOR_BYTES)
        for name, count in class_counts.items()
    } | {
        "words": np.log1p(n_words),
        "bytes_per_word": np.log((n_bytes + _PRIOR_BYTES) / (n_words + _PRIOR_WORDS)),
        "brevity": _arcsine_sqrt_ratio(_PRIOR_WORDS, n_words + _PRIOR_WORDS),
        "short_words": compute_word_ratio(
            is_short.to_numpy(zero_copy_only=False)[word_ids]
        ),
        "doubled_words": compute_word_ratio(
            ~run_start_mask(word_ids, offsets_to_row_indices(word_offsets))
        ),
        "repeated_trigrams": _arcsine_sqrt_ratio(
            np.diff(trigram_offsets - distinct_offsets), n_words + _PRIOR_WORDS
        ),
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _arcsine_sqrt_ratio(count: np.ndarray | int, total: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(count / total))
