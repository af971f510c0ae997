"""Test suffix sorting and repeated-substring removal against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest

from haulbook.llm.kernels.anchors import MAX_RUN_LENGTH, find_anchor_runs
from haulbook.llm.kernels.arrays import lengths_to_offsets
from haulbook.llm.kernels.suffix_sort import COVER, PERIOD, SuffixSorter
from haulbook.llm.repeats import remove_repeats
from tests.llm.support import create_documents_df, random_text, reference_remove_repeats


def assert_matches_reference(spark, rows, min_length=200, **options):
    result_rows = remove_repeats(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    expected = reference_remove_repeats([text for _, text in rows], min_length)
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, expected)
    )


def test_difference_cover_generates_all_residues():
    assert {(high - low) % PERIOD for high in COVER for low in COVER} == set(
        range(PERIOD)
    )


@pytest.mark.parametrize("depth", [1, 7, 31, 32, 61, 62, 93, 200, 517])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    motif = bytes(rng.choices(b"\x00\xff", k=600))
    text = (
        b"".join(motif[rng.randrange(40) : rng.randrange(600)] for _ in range(30))
        + b"ab" * 400
    )
    starts = np.arange(len(text) - depth + 1)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(
            starts, bucket_size=900
        )
    )
    suffixes, differs_from_previous = map(np.concatenate, zip(*buckets))

    prefixes = [text[start : start + depth] for start in suffixes]
    assert len(buckets) > 1
    assert sorted(suffixes) == list(starts)
    assert prefixes == sorted(prefixes)
    assert list(differs_from_previous) == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize("anchor_length", [5, 32, 190, 200])
def test_each_substring_is_in_one_run_and_duplicates_share_an_anchor(anchor_length):
    texts = [
        text.encode()
        for text in [
            "",
            random_text(1, 12_000),
            "short",
            "x" * 9000,
            "yy" + random_text(1, 12_000),
        ]
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = find_anchor_runs(data, offsets, 200, anchor_length, seed=0)
    anchors, positions = {}, []
    for row, run_start, count, anchor, _ in zip(*runs):
        for start in range(run_start, run_start + count):
            positions.append((row, start))
            assert anchors.setdefault(texts[row][start : start + 200], anchor) == anchor
    assert positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 199)
    ]
    assert runs.count.max() < MAX_RUN_LENGTH + 200


def test_edge_case_documents_match_reference(spark):
    passage = random_text(0, 200).replace("é", "e")
    rows = [
        (1, None),
        (2, ""),
        (3, "<" + passage[:200] + ">"),
        (4, random_text(1, 50) + "[" + passage[:200]),
        (5, "(" + passage[300:499] + ")"),
        (6, "{" + passage[300:499] + "}"),
        (7, passage[600:750]),
        (8, passage[750:900]),
        (9, passage[600:900]),
        (10, "a" * 200),
        (11, "b" * 201),
        (12, "€😀" * 3000),
        (13, random_text(2, 60) + random_text(3, 20) + random_text(2, 60)),
        *[(14, random_text(4, 90))] * 3,
        (15, random_text(5, 90)),
        (15, random_text(6, 90) + random_text(7, 50)),
        (None, random_text(7, 80)),
        (None, random_text(8, 80)),
        (16, random_text(9, 30_000)),
        (17, random_text(9, 30_000)[65_000:66_000]),
    ]
    assert_matches_reference(spark, rows)


def test_finds_all_repeats_when_skewed_shards_are_salted(spark):
    passage = random_text(0, 70)
    line = random_text(1, 12)
    rows = [
        (
            doc_id,
            random_text(10 + doc_id % 37, 40) + passage + random_text(100 + doc_id, 40),
        )
        for doc_id in range(40)
    ]
    rows += [
        (
            doc_id,
            random_text(doc_id % 43, 20) + line + random_text(doc_id % 43 + 500, 20),
        )
        for doc_id in range(200, 250)
    ]
    assert_matches_reference(spark, rows, shard_size=8)


def test_finds_repeats_with_small_min_length(spark):
    assert_matches_reference(
        spark,
        [(doc_id, random_text(doc_id, 150)) for doc_id in range(10)],
        min_length=5,
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])
