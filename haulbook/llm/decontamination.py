"""Benchmark decontamination: detect benchmark items in training documents.

The benchmark is indexed and broadcast, so matches are found and verified without shuffling the corpus. A benchmark
too large for a single broadcast is split into blocks, each of which requires one scan of the corpus.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, octet_length, struct

from haulbook.llm.blocks import MAX_BROADCAST_BYTES, iter_bounded_blocks
from haulbook.llm.documents import KEY_TYPE, select_keyed_texts, document_text, without
from haulbook.llm.kernels.containment import ContainmentIndex
from haulbook.llm.workers import Columns, map_slices
from haulbook.operators.joins import lookup_join, union_by_name
from haulbook.operators.scratch import materialize

_LEAK_SCHEMA = f"key {KEY_TYPE}, item_id long, containment double"
# Index memory per signature coordinate: a key, an item index and at most 32 prefilter entries.
_BYTES_PER_COORDINATE = 48


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    permutations: int = 128,
    miss_rate: float = 1e-6,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find (document, item) pairs where the document contains at least `threshold` of the item's distinct shingles.

    Returns `doc_id`, `item_id`, the exact `containment` over the whole document, and the document's `key`. Matching
    ignores case and ASCII punctuation. Given enough permutations, the false negative rate is about `miss_rate` for
    a contiguous match right at the threshold, and somewhat higher for a match scattered across a document.

    An item shorter than a shingle matches every document that contains its words consecutively, however common
    they are. An item in a script without spaces also matches when it appears in full within a longer string.
    Null and empty texts never match. Duplicate items count once, duplicate documents produce duplicate rows, and
    null ids are passed through. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or min(shingle_words, permutations) < 1:
        raise ValueError(
            "threshold must lie above 0 and at most at 1, and the sizes must be at least 1"
        )
    items = benchmark.select(
        col("item_id").cast("long"), document_text(benchmark).alias("text")
    )
    item_bytes = octet_length("text") + permutations * _BYTES_PER_COORDINATE
    block_leaks = []
    for block in iter_bounded_blocks(items, item_bytes, max_broadcast_bytes):
        index = ContainmentIndex(
            block["text"].combine_chunks(),
            shingle_words,
            threshold,
            permutations,
            miss_rate,
        )
        block_leaks.append(
            _search_index(
                select_keyed_texts(documents), index, block["item_id"].to_pylist()
            )
        )
    leaks = (
        union_by_name(block_leaks)
        if block_leaks
        else documents.sparkSession.createDataFrame([], _LEAK_SCHEMA)
    )
    return leaks.select("key.doc_id", "item_id", "containment", "key")


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated`, `n_items` matched and max `containment` (0 if none)."""
    summary = leaks.groupBy("key").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("containment").alias("containment"),
    )
    flagged = lookup_join(
        select_keyed_texts(documents).select("key"), summary, "key"
    ).fillna(0, ["n_items", "containment"])
    return flagged.select(
        "key.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that appear in `leaks`, preserving all columns."""
    return without(documents, leaks)


def _search_index(
    texts: DataFrame, index: ContainmentIndex, item_ids: list[int | None]
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast((index, item_ids))

    def search_batch(batch: pa.RecordBatch) -> Columns:
        block_index, block_item_ids = broadcast_index.value
        matches = list(block_index.search(batch["text"]))
        return {
            "key": batch["key"].take(
                pa.array([row for row, _, _ in matches], pa.int64())
            ),
            "item_id": [block_item_ids[item] for _, item, _ in matches],
            "containment": [containment for _, _, containment in matches],
        }

    leaks = materialize(map_slices(texts, search_batch, _LEAK_SCHEMA))
    broadcast_index.destroy()
    return leaks
