"""Tests for the predefined corpus queries and the corpus pipeline, using the sample tables."""

import hashlib
import os
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

import corpus_pipeline
from haulbook.llm import queries, sql
from haulbook.llm.packing import assemble_sequences
from haulbook.operators.scratch import materialize
from tests.llm.support import (
    collect_row_counts,
    create_documents_df,
    apply_random_edits,
    reference_near_duplicates,
    random_text,
    with_clashing_columns,
    reference_remove_repeats,
)


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["urls", "exact_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    data_dir = sample_data / "sf0.01"
    connection = duckdb.connect()
    for table in ("pages", "documents"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    assert collect_row_counts(query(spark, str(data_dir)), "*") == Counter(
        connection.execute(statement).fetchall()
    )


def test_repeat_removal_and_near_duplicates_match_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    expected = Counter()
    for (doc_id, text), (spans, kept_bytes) in zip(
        rows, reference_remove_repeats([text for _, text in rows], 200)
    ):
        num_bytes = len(text.encode())
        expected[
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ] += 1
    assert (
        collect_row_counts(queries.repeat_removal(spark, str(data_dir)), "*")
        == expected
    )
    assert collect_row_counts(
        queries.near_duplicate_groups(spark, str(data_dir)), "*"
    ) == reference_near_duplicates(rows)


def test_models_are_accurate_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scores_df = materialize(queries.quality_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores_df.collect()
    )
    labelled_df = scores_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert fraction_matching(labelled_df, "predicted = quality") > 0.97
    predictions_df = queries.document_languages(spark, data_dir).where("held_out")
    assert (
        fraction_matching(
            predictions_df.join(
                queries.read_table(spark, data_dir, "documents"), "doc_id"
            ),
            "lang_pred = lang",
        )
        > 0.97
    )


def test_secret_findings_report_counts_spans_and_digest(spark, tmp_path):
    # This is a fake credential for testing.
    table = pa.table(
        {"doc_id": [1, 2], "text": ["é user=ann token=" + "0f" * 12, None]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    high_confidence_spans = "assign:11:41,hex:17:41"
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(high_confidence_spans.encode()).hexdigest(),
            f"account:2:10,{high_confidence_spans}",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_each_stage_removes_only_its_targeted_test_rows(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    high_quality_text = next(
        text
        for doc_id, text in rows
        if labels.get(doc_id) == 1 and 2000 < len(text) < 6000
    )
    low_quality_text = next(
        text for doc_id, text in rows if labels.get(doc_id) == 0 and len(text) > 500
    )
    # Synthetic test data: rearranging the words yields texts that resemble the original but share no shingles with it.
    clean_text = " ".join(reversed(high_quality_text.split(" ")))
    other_text = " ".join(high_quality_text.split(" ")[::2])
    injected_rows = [
        (9001, clean_text),
        (9002, low_quality_text),
        (9003, clean_text),
        (9003, clean_text),
        (9004, apply_random_edits(clean_text, 0, 1)),
    ]
    injected_rows += [
        (9005, f"{other_text} {read_rows(data_dir, 'benchmark', 'text')[0][0]}"),
        (None, None),
        (None, ""),
    ]
    sample_df = queries.read_table(spark, str(data_dir), "documents")
    docs_df = with_clashing_columns(
        sample_df.unionByName(
            spark.createDataFrame(injected_rows, "doc_id long, text string"), True
        )
    )

    expected_dtypes = docs_df.dtypes
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(data_dir))
        )
        retained_ids_by_stage.append(
            sorted(
                doc_id
                for (doc_id,) in collect_row_counts(
                    docs_df.where("doc_id > 9000"), "doc_id"
                )
            )
        )
    assert retained_ids_by_stage == [
        [9001, 9003, 9004, 9005],
        [9001, 9004, 9005],
        [9001, 9005],
        [9001],
        [9001],
    ]
    assert collect_row_counts(
        docs_df.where("piece = 0"), "doc_id"
    ) == collect_row_counts(stage_input_df, "doc_id")


def test_packing_stage_preserves_all_tokens(spark, tmp_path):
    texts = {1: random_text(1, 900), 2: random_text(2, 30), 3: ""}
    packed_df = materialize(
        corpus_pipeline.pack(
            spark, create_documents_df(spark, list(texts.items())), str(tmp_path)
        )
    )
    pieces = packed_df.select("doc_id", "start", "ids", "ids_crc32").collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for doc_id, text in texts.items():
        token_ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT,
        ]
        actual_bytes = b"".join(
            piece.ids for piece in sorted(pieces) if piece.doc_id == doc_id
        )
        assert actual_bytes == struct.pack(f"<{len(token_ids)}I", *token_ids)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert sum(len(row.ids) for row in assemble_sequences(packed_df).collect()) == sum(
        len(row.ids) for row in pieces
    )


def test_pipeline_handles_empty_tables(spark, sample_data, tmp_path):
    for table in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(sample_data / "sf0.001" / table).empty_table(),
            tmp_path / table,
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert packed_df.isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeat_removal,
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.packed_sequences,
        queries.document_languages,
        queries.secret_findings,
        queries.exact_duplicate_groups,
    ],
)
def test_query_handles_invalid_utf8(spark, sample_data, tmp_path, query):
    # The test text is intentionally invalid UTF-8.
    texts = pa.array([b"caf\xe9 \xff\xfe words \xe2\x82" * 20 + b"\xc3"] * 2).view(
        pa.string()
    )
    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": texts, "lang": ["xx"] * 2}),
        tmp_path / "documents.parquet",
    )
    for table in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(sample_data / "sf0.001" / table), tmp_path / table)
    assert sorted(row.doc_id for row in query(spark, str(tmp_path)).collect()) == [0, 1]
