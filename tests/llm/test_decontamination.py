"""Tests for containment search against a brute-force comparison of all benchmark items and documents."""

import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from haulbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from haulbook.llm.kernels.containment import ContainmentIndex
from tests.llm.support import (
    collect_row_counts,
    create_documents_df,
    apply_random_edits,
    random_text,
    shingles,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, random_text(1, 14)),
    (2, random_text(2, 59)),
    (3, random_text(3, 400)),
    (4, random_text(4, 5)),
    (5, "Yes, no"),
]
EDGE_CASE_ITEMS = [
    *BENCHMARK_ITEMS,
    (None, random_text(6, 9)),
    BENCHMARK_ITEMS[0],
    (7, BENCHMARK_ITEMS[0][1]),
    (8, None),
    (9, ""),
]
ROWS = [
    (1, f"{random_text(10, 20_000)} {random_text(1, 14)} {random_text(11, 20_000)}"),
    (2, f"{random_text(12, 77)}\n{apply_random_edits(random_text(2, 59), 0, 3)}"),
    (3, f"{random_text(2, 20)} {random_text(13, 50)}"),
    (4, random_text(3, 300).upper().replace(" ", "!! ")),
    (5, f"{random_text(14, 33)} {random_text(4, 5)}"),
    (5, random_text(15, 300)),
    (6, "yes no"),
    (6, "yes no"),
    (7, "yes no maybe"),
    (10, "yes maybe no"),
    (None, f"{random_text(6, 9)} {random_text(16, 40)}"),
    (8, None),
    (9, ""),
]


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def normalized_shingles(text):
    return shingles(re.sub("[,!]", " ", (text or "").lower()))


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 30_000])
def test_leaks_match_brute_force_with_one_or_many_broadcast_blocks(
    spark, max_broadcast_bytes
):
    expected = Counter()
    for doc_id, text in ROWS:
        doc_ngrams = {
            shingle[start:end]
            for shingle in normalized_shingles(text)
            for start, end in combinations(range(6), 2)
        }
        for item_id, item in set(EDGE_CASE_ITEMS):
            item_shingles = normalized_shingles(item)
            if item_shingles and 2 * len(item_shingles & doc_ngrams) >= len(
                item_shingles
            ):
                expected[
                    doc_id,
                    item_id,
                    len(item_shingles & doc_ngrams) / len(item_shingles),
                ] += 1
    leaks_df = find_leaks(
        create_documents_df(spark, ROWS),
        create_benchmark_df(spark, EDGE_CASE_ITEMS),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert expected.total() == 9
    assert collect_row_counts(leaks_df, "doc_id", "item_id", "containment") == expected


def test_finds_half_contained_items_at_any_size_and_offset():
    items = [random_text(size, size + 4) for size in range(1, 300)]
    halves = (random_text(size, (size + 1) // 2 + 4) for size in range(1, 300))
    texts = [
        f"{random_text(1000 + row, row * 7 % 500)} {half} {random_text(2000 + row, 500)}"
        for row, half in enumerate(halves)
    ]
    index = ContainmentIndex(
        pa.array(items), width=5, threshold=0.5, permutations=128, miss_rate=1e-6
    )
    assert [(row, item) for row, item, _ in index.search(pa.array(texts))] == [
        (row, row) for row in range(299)
    ]


def find_matches(items, texts):
    index = ContainmentIndex(
        pa.array(items), width=5, threshold=0.5, permutations=128, miss_rate=1e-6
    )
    return sorted(index.search(pa.array(texts)))


@pytest.mark.parametrize("words", [1, 2, 3, 4])
def test_finds_item_shorter_than_shingle_in_longer_texts(words):
    item = " ".join(["quartz", "sphinx", "jump", "waltz"][:words])
    matching_texts = [
        item,
        f"{item} {random_text(1, 50)}",
        f"{random_text(2, 50)} {item}",
        f"{random_text(3, 900)} “{item.upper()}” and so on",
    ]
    non_matching_texts = [
        "",
        f"{random_text(4, 9)} x{item}",
        f"{item}x {random_text(5, 9)}",
        "sphinx jump waltz",
    ]
    assert find_matches(
        [random_text(6, 20), item], matching_texts + non_matching_texts
    ) == [(row, 1, 1.0) for row in range(len(matching_texts))]
    assert find_matches([item], non_matching_texts) == find_matches([item], [""]) == []


@pytest.mark.parametrize(
    "item",
    [
        "哪一条河是世界上最长的河？",
        "长河",
        "どの川が一番長いですか",
        "แม่น้ำสายใดยาวที่สุด",
        "甲 乙 丙 丁 戊",
    ],
)
def test_finds_embedded_item_in_scripts_without_spaces(item):
    texts = [f"他问{item}然后走了", f"他问{item[:-1]}然后走了", item]
    assert find_matches([item], texts) == [(0, 0, 1.0), (2, 0, 1.0)]


def test_only_contaminated_rows_are_flagged_and_dropped(spark):
    docs_df = create_documents_df(spark, ROWS)
    leaks_df = find_leaks(docs_df, create_benchmark_df(spark, EDGE_CASE_ITEMS))
    flagged_df = flag_contaminated(docs_df, leaks_df)
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert flagged_df.count() == len(ROWS)
    assert flagged_df.where("doc_id = 1").first() == (1, True, 2, 1.0)
    assert clean_df.dtypes == docs_df.dtypes
    assert (
        collect_row_counts(clean_df, "doc_id")
        == collect_row_counts(flagged_df.where("not contaminated"), "doc_id")
        == Counter(zip([3, 5, 8, 9, 10]))
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], BENCHMARK_ITEMS),
        (ROWS, []),
        (ROWS, [(1, None)]),
        ([(1, None)], BENCHMARK_ITEMS),
    ],
)
def test_empty_tables_and_null_texts_return_no_leaks(spark, rows, items):
    assert find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).isEmpty()
