"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import string
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from haulbook.llm.documents import document_text
from haulbook.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from haulbook.llm.workers import Columns, map_slices

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 * 2**20
_CACHE_BYTES = 40 * 2**20
_WORDS_PER_CALL = 512

# Byte classes used to find word boundaries.
_UNKNOWN, _SPACE, _LETTER, _STOP, _VISIBLE = range(5)
_KINDS = {
    _SPACE: " \n",
    _LETTER: string.ascii_letters + string.digits,
    _STOP: ".,;:!?",
    _VISIBLE: string.punctuation,
}
_KIND_OF_BYTE = bytes(
    next(
        (byte_class for byte_class, chars in _KINDS.items() if chr(byte) in chars),
        _UNKNOWN,
    )
    for byte in range(256)
)


def tokenize_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `max_length` tokens.

    `tokenizer_file` is a `tokenizers` JSON file, needed only on the driver. Only a document's first piece can be
    shorter than `max_length`. Returns `doc_id`, `piece` (0-based), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32).

    A null or empty text yields one piece containing only `end_id`. Every row is tokenized, even if its id is
    null or duplicated. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1; got {max_length}")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_length)
        row_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        end = (
            token_counts[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * max_length
        )
        length = np.minimum(end, max_length)
        id_bytes = ids.astype(ID_TYPE, copy=False).view(np.uint8)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": end - length,
            "length": length,
            "ids": binary_array(
                id_bytes, lengths_to_offsets(length) * ID_TYPE.itemsize
            ),
        }

    texts = documents.select(
        col("doc_id").cast("long"), document_text(documents).alias("text")
    )
    return map_slices(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Byte-level pre-tokenization never merges whitespace with the preceding character, or punctuation with a letter,
    so texts can safely be split at those boundaries. Other kinds of tokenizer receive unsplit texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(definition))
        self._known = self._tokenized(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. No special tokens are added."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            np.sort(np.concatenate((offsets, _find_word_ends(data))))
            if self._by_word
            else offsets
        )
        words = (
            binary_array(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        id_bytes, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        while self._known.nbytes > _CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = self._tokenized(words.take(misses))
        entries = pa.concat_tables(
            [self._known.filter(word_indices.is_valid()), new_entries]
        )
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if len(new_entries)
            else self._known
        )
        return (
            entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate((hits, misses))))
        )

    def _tokenized(self, words: pa.Array) -> pa.Table:
        """Tokenize each word independently, batching tokenizer calls to reduce overhead."""
        ids = array("I")
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
            np.add.at(counts, start + np.array(encoding.word_ids, np.int64), 1)
        id_bytes = np.frombuffer(ids.tobytes(), np.uint8)
        return pa.table(
            {
                "word": words,
                "ids": binary_array(
                    id_bytes, lengths_to_offsets(counts) * ID_TYPE.itemsize
                ),
            }
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return the worker process's encoder, reusing it and its word cache across tasks."""
    return CachingEncoder(definition)


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added = definition["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["rstrip"]
            or set(token["content"]) & set(_KINDS[_SPACE] + _KINDS[_STOP])
            for token in added
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace follows a visible character or one of `.,;:!?` an alphanumeric."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(_KIND_OF_BYTE), np.uint8
    ).copy()
    # These are the UTF-8 lead bytes for U+00C0 to U+07FF, a range with no whitespace.
    byte_classes[np.flatnonzero((data >= 0xC3) & (data <= 0xDF)) + 1] = _VISIBLE
    before = byte_classes[:-1]
    after = byte_classes[1:]
    return (
        np.flatnonzero(
            (after == _SPACE) & (before > _SPACE)
            | (after == _STOP) & (before == _LETTER)
        )
        + 1
    )
