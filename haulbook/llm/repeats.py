"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

A suffix array of a whole corpus is too large to shuffle or hold in memory, so it is built in shards. Suffixes are
sharded by an anchor that depends only on their first `min_length` bytes, so suffixes that share this prefix (ties)
are always co-located. Adjacent suffixes usually share an anchor and are shuffled together as one run of text. A
shard whose anchor occurs only once has no ties and is not shuffled. Tasks sort one block of shards at a time with
the difference-cover sorter. Hashes are used only for partitioning; the sort determines equality.

Skewed shards are salted. Each sub-shard is sorted independently and forwards one suffix per group of ties to the
next pass, where longer anchors separate the suffixes that differ.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from haulbook.llm.documents import KEY_TYPE, limit_duplicates, select_keyed_texts
from haulbook.llm.kernels import arrays
from haulbook.llm.kernels.anchors import find_anchor_runs
from haulbook.llm.kernels.suffix_sort import SuffixSorter, tie_mask
from haulbook.llm.steps import checkpoint_step
from haulbook.llm.workers import Columns, map_partitions, map_slices, iter_slices
from haulbook.operators.joins import lookup_join, union_by_name

_FIRST_ANCHOR_BYTES = 32
# On each pass, the part of a substring not covered by its anchor shrinks by this factor.
_ANCHOR_GROWTH = 16
_EXCERPT_TYPE = f"struct<key: {KEY_TYPE}, start: bigint, length: bigint>"


def remove_repeats(
    documents: DataFrame, min_length: int = 200, shard_size: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs at another position.

    Texts are compared as UTF-8 bytes. All occurrences are removed, even if they overlap or are in the same document, and
    matches never span documents. Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed byte
    ranges, sorted and end-exclusive) and `kept` (the remaining bytes; binary, as a range may split a character).

    Null and short texts have nothing removed. Duplicate rows count as repeats, so their text is removed. Rows with
    the same or a null id are separate documents. Other columns are ignored. `shard_size` is the number of text
    runs above which a shard is salted; it does not affect the result.
    """
    if min_length < 1 or shard_size < 4:
        raise ValueError(
            f"min_length must be at least 1 and shard_size at least 4; got {min_length}, {shard_size}"
        )
    texts = select_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    repeated_ranges = _find_repeated_ranges(texts, min_length, shard_size)
    ranges_by_key = repeated_ranges.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    with_ranges = lookup_join(texts, ranges_by_key, "key").select(
        "key.doc_id", "text", "ranges"
    )
    return map_slices(
        with_ranges,
        _remove_ranges,
        "doc_id long, n_bytes long, spans array<struct<start:long, end:long>>, kept binary",
    )


def _find_repeated_ranges(texts: DataFrame, length: int, shard_size: int) -> DataFrame:
    """Return the byte ranges that cover all repeated substrings, by document key. Ranges may overlap."""
    range_dfs = []
    excerpts = _to_excerpts(texts, lit(0))
    for pass_index in count():
        anchor_length = (
            length - max(length - _FIRST_ANCHOR_BYTES, 0) // _ANCHOR_GROWTH**pass_index
        )
        runs = checkpoint_step(
            _find_shared_anchor_runs(
                excerpts, length, anchor_length, pass_index, shard_size
            )
        )
        shards = (
            _extract_run_texts(excerpts, runs, length)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        schema = f"key {KEY_TYPE}, start long, end long, handed_on boolean, text binary"
        pass_result = checkpoint_step(
            map_partitions(shards, partial(_sort_shards, length=length), schema)
        )
        range_dfs.append(
            pass_result.where(~col("handed_on")).select("key", "start", "end")
        )
        excerpts = _to_excerpts(pass_result.where("handed_on"), col("start"))
        if excerpts.isEmpty():
            return union_by_name(range_dfs)


def _to_excerpts(texts: DataFrame, start: Column) -> DataFrame:
    location = struct("key", start.alias("start"), F.length("text").alias("length"))
    return texts.select(location.cast(_EXCERPT_TYPE).alias("excerpt"), "text")


def _find_shared_anchor_runs(
    excerpts: DataFrame, length: int, anchor_length: int, seed: int, shard_size: int
) -> DataFrame:
    """For each excerpt, return the runs of suffixes whose anchor occurs more than once, with their shards."""

    def find_runs(batch: pa.RecordBatch) -> Columns:
        runs = find_anchor_runs(
            *arrays.flatten_bytes(batch["text"]), length, anchor_length, seed
        )
        return runs._asdict() | {"excerpt": batch["excerpt"].take(runs.row)}

    schema = (
        f"excerpt {_EXCERPT_TYPE}, start int, count int, anchor long, recurs boolean"
    )
    runs = checkpoint_step(map_slices(excerpts, find_runs, schema))
    anchor_counts = runs.groupBy("anchor").agg(
        F.count("*").alias("size"), bool_or("recurs").alias("recurs")
    )
    shared_anchors = anchor_counts.where((col("size") > 1) | col("recurs"))
    salt_counts = shared_anchors.select(
        "anchor", ceil(col("size") / shard_size).alias("parts")
    )
    shard = xxhash64("anchor", pmod(xxhash64("excerpt", "start"), col("parts")))
    run = struct(
        "start", "count", shard.alias("shard"), (col("parts") > 1).alias("salted")
    )
    return (
        lookup_join(runs, salt_counts, "anchor", "inner")
        .groupBy("excerpt")
        .agg(collect_set(run).alias("runs"))
    )


def _extract_run_texts(excerpts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract the text of each run. Two copies of a duplicate row are enough to mark all its suffixes as repeated."""
    exploded_runs = (
        limit_duplicates(excerpts, 2, "excerpt")
        .join(runs, "excerpt")
        .select("excerpt", "text", inline("runs"))
    )
    return exploded_runs.select(
        "excerpt.key",
        (col("excerpt.start") + col("start")).alias("start"),
        col("text").substr(col("start") + 1, col("count") + (length - 1)).alias("text"),
        "shard",
        "salted",
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by shard into blocks of bounded size, without splitting a shard."""
    pending = []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        last_shard_start = int(
            np.flatnonzero(arrays.run_start_mask(rows["shard"].to_numpy()))[-1]
        )
        if last_shard_start:
            yield pa.concat_batches([*pending, rows[:last_shard_start]])
            pending = []
        pending.append(rows[last_shard_start:])
    if pending:
        yield pa.concat_batches(pending)


def _sort_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    for block in _rebatch_by_shard(batches):
        data, offsets = arrays.flatten_bytes(block["text"])
        starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        is_repeated, is_first_occurrence = np.zeros((2, len(data)), bool)
        for suffixes, is_group_start in SuffixSorter(data, length).buckets(starts):
            is_repeated[suffixes[tie_mask(is_group_start)]] = True
            is_first_occurrence[
                np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
            ] = True
        is_salted = np.repeat(
            block["salted"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        yield _to_document_ranges(block, is_repeated, length, handed_on=False)
        yield _to_document_ranges(
            block, is_first_occurrence & is_salted, length, handed_on=True
        )


def _to_document_ranges(
    block: pa.RecordBatch, start_mask: np.ndarray, length: int, handed_on: bool
) -> Columns:
    """Return the document ranges covered by the substrings marked in `start_mask`, with text for the next pass if `handed_on`."""
    data, offsets = arrays.flatten_bytes(block["text"])
    row, run_start, run_end = arrays.find_marked_runs(start_mask, offsets)
    size = run_end - run_start + length - 1
    start = block["start"].to_numpy()[row] + run_start - offsets[row]
    forwarded_size = size * handed_on
    return {
        "key": block["key"].take(row),
        "start": start,
        "end": start + size,
        "handed_on": np.full(len(row), handed_on),
        "text": arrays.binary_array(
            data[arrays.concat_ranges(run_start, forwarded_size)],
            arrays.lengths_to_offsets(forwarded_size),
        ),
    }


def _remove_ranges(batch: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten_bytes(batch["text"])
    ranges = batch["ranges"].flatten()
    base_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(batch["ranges"]).fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, base_offsets + ranges.field("start").to_numpy(), 1)
    np.add.at(coverage_deltas, base_offsets + ranges.field("end").to_numpy(), -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    row, start, end = arrays.find_marked_runs(is_removed, offsets)
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": arrays.list_array(spans, span_offsets),
        "kept": arrays.binary_array(
            data[~is_removed],
            offsets - arrays.lengths_to_offsets(end - start)[span_offsets],
        ),
    }
