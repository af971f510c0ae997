"""Test tokenization against the reference tokenizer and packing against sequential best-fit decreasing."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from haulbook.llm import tokenizing
from haulbook.llm.packing import assemble_sequences, pack_best_fit
from haulbook.llm.queries import TOKENIZER_FILE
from haulbook.llm.tokenizing import ID_TYPE, CachingEncoder, tokenize_pieces
from tests.llm.support import (
    collect_row_counts,
    create_documents_df,
    random_text,
    with_clashing_columns,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_contiguous_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def create_lengths_df(spark, lengths):
    return with_clashing_columns(
        spark.createDataFrame(list(zip(lengths)), "length int")
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    parts = [*" \n\t\r.,!'-1a", "  ", "\n\n", "'s", "'ll", "word", "é", "中", "😀"]
    parts += ["\u00a0", "\u2003", "\x85", "<|endoftext|>"]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = CachingEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    with patch.object(tokenizing, "_CACHE_BYTES", 50_000):
        for _ in range(4):
            texts = [
                "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)
            ]
            ids, offsets = encoder.encode(pa.array(texts))
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 128), (30, 60), (1, 4), (65, 65)]
)
def test_packing_uses_no_more_sequences_than_best_fit_decreasing(
    spark, shortest, longest
):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 3000).tolist()
    packed_df = pack_best_fit(create_lengths_df(spark, lengths), 128)
    assert collect_row_counts(packed_df, "length", "size") == Counter(
        (length, "extra") for length in lengths
    )
    assert count_contiguous_sequences(packed_df, 128) <= best_fit_decreasing(
        lengths, 128
    )


def test_packing_finds_best_fit_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    packed_df = pack_best_fit(
        create_lengths_df(session, [6, 7, 8, 9, 4, 3, 2, 1] * 20 + [5] * 100), 10
    )
    assert count_contiguous_sequences(packed_df, 10) == 130


def test_packs_three_pieces_per_sequence_when_they_fit(spark):
    lengths = [45] * 2 + [33] * 60 + [30] * 60 + [10] * 20
    assert (
        count_contiguous_sequences(
            pack_best_fit(create_lengths_df(spark, lengths), 100), 100
        )
        == 41
    )


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    packed_df = pack_best_fit(create_lengths_df(spark, [None, 0, -1, 11]), 10)
    assert collect_row_counts(packed_df, "sequence_id", "offset") == {(None, None): 4}


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 30),
        (4, "a" + " a" * 31),
        (None, "x"),
        (6, random_text(0, 20_000)),
    ]
    rows += [(5, "twice")] * 2
    packed_df = pack_best_fit(
        tokenize_pieces(
            create_documents_df(spark, rows), tokenizer_path(), end_id=2, max_length=32
        ),
        32,
    )
    assert set(
        collect_row_counts(
            packed_df.where("doc_id in (3, 4)"), "doc_id", "piece", "start", "length"
        )
    ) == {
        (3, 0, 0, 32),
        (4, 0, 0, 1),
        (4, 1, 1, 32),
    }
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.piece):
        actual[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    assert actual == expected


def test_empty_input_returns_no_pieces(spark):
    assert pack_best_fit(
        tokenize_pieces(create_documents_df(spark, []), tokenizer_path(), 2, 32), 32
    ).isEmpty()
