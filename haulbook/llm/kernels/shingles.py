"""Tokenization and word shingling. Words are split on ASCII whitespace, and only A to Z are lowercased."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from haulbook.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` words. A shorter text has one shingle, or none if it has no words."""
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into a flat, dictionary-encoded array of words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().dictionary_encode()
    is_word = (pc.binary_length(tokens.dictionary).to_numpy() > 0)[
        tokens.indices.to_numpy()
    ]
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_shingles(
    words: pa.DictionaryArray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute 64-bit hashes of the shingles defined by `shingle_set`, in text order and including duplicates."""
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(offsets)
    # Zero-pad each text so that one shorter than `width` still fills a shingle.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - width]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def hash_text_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return hash_shingles(*split_words(texts), width)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(is_first)[offsets]
