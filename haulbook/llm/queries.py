"""Predefined queries that run the corpus operators over the full tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from haulbook.llm.credentials import DETECTORS, scan_secrets
from haulbook.llm.decontamination import find_leaks, flag_contaminated
from haulbook.llm.exact_duplicates import group_exact_duplicates
from haulbook.llm.language import UNDETERMINED, fit_languages, identify_language
from haulbook.llm.near_duplicates import group_near_duplicates
from haulbook.llm.packing import pack_best_fit
from haulbook.llm.quality import QualityModel, fit_quality, score_quality
from haulbook.llm.repeats import remove_repeats
from haulbook.llm.tokenizing import tokenize_pieces
from haulbook.llm.url_filter import apply_url_rules
from haulbook.sources.snapshot import Snapshot

MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(Snapshot(spark, folder).path(name))


def held_out() -> Column:
    """Return whether a row is in the holdout set, the quarter of all ids excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on `documents` using the folder's labels, excluding the holdout set."""
    return fit_quality(
        documents.where(~held_out()),
        read_table(documents.sparkSession, folder, "labels"),
    )


def build_token_pieces(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize each document into pieces that fit in a sequence. The folder defaults to TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(documents, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def packing_layout(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each piece's sequence, offset and token id checksum. The folder defaults to TOKENIZER_DIR."""
    pieces = build_token_pieces(documents, tokenizer_folder)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_tokens(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the columns of `packing_layout` plus each piece's `ids`, as input for `assemble_sequences`."""
    packed = pack_best_fit(
        build_token_pieces(documents, tokenizer_folder), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of good quality, using a model trained without the holdout set."""
    documents = read_table(spark, folder, "documents")
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    scored = score_quality(documents, train_quality_model(documents, folder))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return group_near_duplicates(read_table(spark, folder, "documents")).drop("key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of the five-word shingles of a benchmark item."""
    documents = read_table(spark, folder, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, read_table(spark, folder, "benchmark"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest match in URL_RULES and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the pieces of all documents into sequences of 1,024 tokens."""
    return packing_layout(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, flagging it as `rejected` if the margin over the runner-up is too small."""
    documents = read_table(spark, folder, "documents")
    return identify_language(
        documents, fit_languages(documents.where(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong findings, plus the spans of all its findings."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS if not detector.weak),
        sha2(
            format_spans(F.filter("findings", lambda finding: ~finding["weak"])), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace, and identify the row to keep."""
    return group_exact_duplicates(read_table(spark, folder, "documents")).drop("key")
