"""Tests for chunk-based exact deduplication against a reference that groups by whitespace-stripped text."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length, xxhash64

from haulbook.llm.exact_duplicates import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    split_content_chunks,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.support import (
    assert_no_python_udfs,
    collect_row_counts,
    create_documents_df,
    random_text,
)
from tests.support.plans import get_physical_plan

LONG_TEXT = random_text(0, 30_000)
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "a b"),
    (5, "ab"),
    (6, "a\x0bb"),
    (7, "a\u00a0b"),
    (8, "A b"),
]
ROWS += [
    (9, "😀é"),
    (9, "😀é"),
    (9, "other"),
    (None, "alone"),
    (10, LONG_TEXT),
    (11, LONG_TEXT.replace(" ", "\r\n")),
]
ROWS += [
    (12, LONG_TEXT[:-1] + "z"),
    (13, "x" * 8192 + "y" * 8192),
    (14, "y" * 8192 + "x" * 8192),
    (None, "a\tb"),
]


def test_chunking_is_lossless_and_stable_after_insertion(spark):
    texts = [LONG_TEXT, "inserted " + LONG_TEXT, "😀\n" * 9000, ""]
    rows = (
        spark.createDataFrame(zip(texts), "text string")
        .select(split_content_chunks(col("text")))
        .collect()
    )
    chunks = [list(map(bytes, row[0])) for row in rows]
    assert [b"".join(doc_chunks).decode() for doc_chunks in chunks] == texts
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES
        for doc_chunks in chunks
        for chunk in doc_chunks[:-1]
    )
    assert len(set(chunks[0]) - set(chunks[1])) <= 3 < len(chunks[0]) / 10


@pytest.mark.parametrize(
    "fingerprint",
    [xxhash64, lambda chunk: length(chunk) % 2],
    ids=["hashed", "colliding"],
)
def test_groups_are_exact_despite_fingerprint_collisions(
    spark, written_plans, fingerprint
):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (*_, doc_id) in enumerate(sorted(members)):
            expected[doc_id, min(members)[2], len(members), rank == 0, digest] += 1
    actual_df = group_exact_duplicates(create_documents_df(spark, ROWS), fingerprint)
    assert (
        collect_row_counts(
            actual_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )
    assert_no_python_udfs([*written_plans, get_physical_plan(actual_df)])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [3, 4, 7, 8, 9, 9, None, 11, 12, 13, 14]
    assert collect_row_counts(deduplicated_df, "doc_id", "row") == Counter(
        (doc_id, "extra") for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(create_documents_df(spark, [])).isEmpty()
