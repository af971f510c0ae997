"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries and represented by a manifest (the `recipe` column), the ordered
list of its chunk ids. Each distinct chunk is shuffled once to check for hash collisions. Later stages shuffle only
the manifests, about 1% of the text size, and equal manifests guarantee equal texts.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    encode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from haulbook.llm.documents import select_keyed_texts, select_one_per_key
from haulbook.operators.joins import lookup_join
from haulbook.operators.scratch import materialize

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends after this many consecutive bytes each match a character class covering half of all byte values.
_BOUNDARY_BYTES = 9
# This charset maps each byte to one character, which lets a regular expression match raw bytes.
_BYTES_AS_TEXT = "ISO-8859-1"

Fingerprint = Callable[[Column], Column]


def group_exact_duplicates(
    documents: DataFrame, fingerprint: Fingerprint = xxhash64
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the most characters in its original text, breaking ties by lowest id.
    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text without
    whitespace) and the row's `key`. `fingerprint` computes chunk ids; collisions affect run time but not results.

    Null, empty and blank texts form one group. Duplicate rows all count toward `group_size`, and only one of
    them is `kept`. Null ids sort last. Other columns are ignored.
    """
    manifests = _build_chunk_manifests(documents, fingerprint)
    doc_id = col("key.doc_id")
    sort_key = struct(
        (-col("n_chars")).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id,
        "row",
    )
    groups = manifests.groupBy("recipe", "variants").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return lookup_join(manifests, groups, ["recipe", "variants"], "inner").select(
        doc_id,
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the kept row of each duplicate group, preserving all columns."""
    return select_one_per_key(
        documents, group_exact_duplicates(documents).where("kept")
    )


def split_content_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into an array of content-defined chunks. An edit affects only nearby chunks."""
    boundary_pattern = "".join(map(_build_half_byte_class, range(_BOUNDARY_BYTES)))
    prefix_pattern = (
        f".{{{MIN_CHUNK_BYTES - _BOUNDARY_BYTES},{MAX_CHUNK_BYTES - _BOUNDARY_BYTES}}}?"
    )
    chunk_pattern = lit(
        f"(?s){prefix_pattern}{boundary_pattern}|.{{1,{MAX_CHUNK_BYTES}}}"
    )
    chunks = regexp_extract_all(
        decode(text.cast("binary"), _BYTES_AS_TEXT), chunk_pattern, 0
    )
    return transform(chunks, lambda chunk: encode(chunk, _BYTES_AS_TEXT))


def _build_half_byte_class(seed: int) -> str:
    """Build a regex class with one byte value from each adjacent pair, so it matches half of any script's bytes."""
    random_bytes = hashlib.shake_128(bytes([seed])).digest(128)
    return (
        "["
        + "".join(
            rf"\x{2 * pair + byte % 2:02x}" for pair, byte in enumerate(random_bytes)
        )
        + "]"
    )


def _build_chunk_manifests(documents: DataFrame, fingerprint: Fingerprint) -> DataFrame:
    """Return one row per document with its manifest (`recipe`) and `variants` to disambiguate colliding chunk ids."""
    stripped_text = regexp_replace("text", _WHITE_SPACE, "")
    texts = select_keyed_texts(documents).select(
        "key", length("text").alias("n_chars"), stripped_text.alias("text")
    )
    manifests = materialize(
        texts.select(
            "key",
            "n_chars",
            monotonically_increasing_id().alias("row"),
            sha2("text", 256).alias("text_sha256"),
            transform(
                split_content_chunks(col("text")), lambda chunk: fingerprint(chunk)
            ).alias("recipe"),
        )
    )
    chunks = texts.select(
        "key", posexplode(split_content_chunks(col("text"))).alias("place", "chunk")
    )
    chunks = chunks.withColumn("chunk_id", fingerprint(col("chunk")))
    chunks_per_id = (
        chunks.select("chunk_id", "chunk").distinct().groupBy("chunk_id").count()
    )
    colliding_ids = materialize(
        chunks_per_id.where(col("count") > 1).select("chunk_id")
    )
    empty_variants = array().cast("array<struct<place: int, variant: int>>")
    if colliding_ids.isEmpty():
        return manifests.withColumn("variants", empty_variants)
    resolved = lookup_join(
        manifests,
        _resolve_hash_collisions(
            materialize(chunks.join(colliding_ids, "chunk_id", "left_semi"))
        ),
        "key",
    )
    return resolved.withColumn("variants", coalesce("variants", empty_variants))


def _resolve_hash_collisions(collisions: DataFrame) -> DataFrame:
    """Number the distinct chunks that share an id, then collect those numbers per document in position order."""
    variant = row_number().over(Window.partitionBy("chunk_id").orderBy("chunk"))
    chunk_variants = (
        collisions.select("chunk_id", "chunk")
        .distinct()
        .select("chunk", variant.alias("variant"))
    )
    sorted_variants = sort_array(collect_set(struct("place", "variant")))
    return (
        collisions.join(chunk_variants, "chunk")
        .groupBy("key")
        .agg(sorted_variants.alias("variants"))
    )
