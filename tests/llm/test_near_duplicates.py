"""Tests for similarity sketches, prefix filtering and near-duplicate grouping against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from haulbook.llm.kernels.sketches import EMPTY, compute_similarity_sketches
from haulbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from haulbook.llm.prefix_filter import find_cross_component_pairs
from tests.llm.support import (
    are_similar,
    collect_row_counts,
    create_documents_df,
    apply_random_edits,
    reference_near_duplicates,
    random_text,
)


def assert_matches_reference(spark, rows):
    groups_df = group_near_duplicates(create_documents_df(spark, rows))
    assert collect_row_counts(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_near_duplicates(rows)


def candidates(spark, sets, components):
    rows = [
        (node, components[node], len(elements), list(elements))
        for node, elements in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(
        rows, "node long, component long, size long, elements array<long>"
    )
    return set(
        collect_row_counts(
            find_cross_component_pairs(sets_df, Fraction(3, 4)), "other", "node"
        )
    )


@pytest.mark.parametrize("size", [1, 10, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    common, left_only, right_only = np.random.default_rng(size).integers(
        2**63, size=(3, 200, size), dtype=np.uint64
    )
    offsets = np.arange(201) * 2 * size
    left, right = (
        compute_similarity_sketches(
            np.hstack((common, exclusive)).ravel(), offsets, 160
        )
        for exclusive in (left_only, right_only)
    )
    agreement = (left == right).mean(axis=1)
    assert (left != EMPTY).all()
    assert agreement.mean() == pytest.approx(1 / 3, abs=0.01)
    assert agreement.std() < 1.15 * np.sqrt(2 / 9 / 160)


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(16), rng.randint(1, 14))) for _ in range(120)]
    components = [node % 30 for node in range(120)]
    cross_component_pairs = {
        pair
        for pair in combinations(range(120), 2)
        if components[pair[0]] != components[pair[1]]
    }
    similar_pairs = {
        pair
        for pair in cross_component_pairs
        if are_similar(sets[pair[0]], sets[pair[1]])
    }
    assert (
        set()
        < similar_pairs
        <= candidates(spark, sets, components)
        < cross_component_pairs
    )


def test_shared_passage_and_large_component_produce_no_candidate_pairs(spark):
    overlapping_sets = [
        {*range(60), *range(1000 * node, 1000 * node + 12)} for node in range(1, 100)
    ]
    duplicate_sets = [set(range(200, 260))] * 100
    assert (
        candidates(spark, overlapping_sets + duplicate_sets, [*range(99), *[99] * 100])
        == set()
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = random_text(0, 400).split()
    rows = [
        (doc_id, " ".join(words[9 * doc_id : 9 * doc_id + 90])) for doc_id in range(12)
    ]
    rows += [
        (20, random_text(1, 44)),
        (21, random_text(1, 34)),
        (22, random_text(2, 45)),
        (23, random_text(2, 34)),
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, " \t"),
        (33, "Two words"),
        (34, "two\x0bWORDS "),
        (35, "É"),
        (36, "é"),
    ]
    rows += [
        (37, "two\u00a0words"),
        (38, "a a a a a a"),
        (39, "a a a a a"),
        (40, "a a a a"),
    ]
    rows += [(41, random_text(3, 30))] * 2 + [
        (41, random_text(4, 30)),
        (None, random_text(4, 30)),
        (None, random_text(5, 30)),
    ]
    rows += [
        (50, random_text(6, 30_000)),
        (-1, apply_random_edits(random_text(6, 30_000), 1, 300)),
        (52, random_text(6, 15_000)),
    ]
    assert_matches_reference(spark, rows)


def test_finds_all_matches_in_skewed_buckets(spark):
    original = random_text(0, 120)
    rows = [
        (doc_id, apply_random_edits(original, doc_id, doc_id % 7))
        for doc_id in range(90)
    ]
    for doc_id in range(100, 160, 2):
        rows += [
            (doc_id, f"{original} {random_text(doc_id, 45)}"),
            (doc_id + 1, f"{original} {random_text(doc_id, 90)}"),
        ]
    assert_matches_reference(spark, rows)


def test_finds_matches_between_non_representative_members_of_single_bucket(spark):
    passage = random_text(0, 2000)
    rows = [
        (doc_id, f"{passage} {random_text(doc_id // 2 + 1, 14 + doc_id % 2)}")
        for doc_id in range(8)
    ]
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), threshold=0.999, bands=1, band_size=1
    )
    assert set(collect_row_counts(groups_df, "doc_id", "component_id")) == {
        (doc_id, doc_id // 2 * 2) for doc_id in range(8)
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, random_text(0, 50)),
            (1, random_text(0, 51)),
            (1, random_text(0, 51)),
            (3, None),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id", "key") == {
        (1, "extra"): 1,
        (3, "extra"): 1,
        (4, "extra"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])
