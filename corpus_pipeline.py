"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the labels and
the benchmark. Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from haulbook.llm.decontamination import drop_contaminated, find_leaks
from haulbook.llm.exact_duplicates import drop_exact_duplicates
from haulbook.llm.near_duplicates import drop_near_duplicates
from haulbook.llm.quality import filter_by_quality
from haulbook.llm.queries import (
    MIN_QUALITY,
    packed_tokens,
    train_quality_model,
    read_table,
)
from haulbook.operators.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are dropped."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, including null and empty texts."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a sequence. An empty text yields one token."""
    return packed_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("minhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
