"""Document keys and key-based filters that handle null and duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_text(documents: DataFrame) -> Column:
    return sanitize_text(documents["text"])


def document_key(documents: DataFrame) -> Column:
    """Build a composite key from the id and the text hash. Rows share a key only if both match."""
    # Matching the stored key type exactly lets joins skip a cast and reuse an existing partitioning on this key.
    return struct(documents["doc_id"], xxhash64(document_text(documents))).cast(
        KEY_TYPE
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `key` and `text`, so other input columns cannot collide with intermediate columns."""
    return documents.select(
        document_key(documents).alias("key"), document_text(documents).alias("text")
    )


def limit_duplicates(df: DataFrame, max_copies: int, key: str) -> DataFrame:
    """Keep at most `max_copies` rows per `key`. A partial limit is applied before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        df.withColumn("copy", row_number).where(col("copy") <= max_copies).drop("copy")
    )


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the `key` column of `excluded`, preserving all columns."""
    keys = excluded.select("key")
    return documents.join(keys, document_key(documents) == keys["key"], "left_anti")


def select_one_per_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each distinct `key` in `keys`, preserving all columns."""
    deduplicated = limit_duplicates(
        documents.select(
            document_key(documents).alias("key"), struct("*").alias("row")
        ),
        1,
        "key",
    )
    return deduplicated.join(keys.select("key").distinct(), "key", "left_semi").select(
        "row.*"
    )
