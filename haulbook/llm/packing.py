"""Bulk-synchronous best-fit packing of pieces into sequences.

Each step range-sorts the pending pieces together with the gaps (free space) of the open sequences, largest first,
and sweeps them in order: a gap is pushed onto a stack, and a piece pops the top one, which is its tightest fit.
Pieces competing for a gap are assigned by rank. The stack is never materialized. Its depth at any row is derived
from the row's rank and the counts in earlier partitions, so all partitions are swept in parallel, and a piece's
gap is the preceding row at the same depth. The gaps are then reduced and the next step begins.

Only counts by size are collected to the driver: per step, at most two per possible size plus one per partition.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from haulbook.operators.joins import union_by_name
from haulbook.operators.scratch import materialize

# Empty sequences have the largest gaps, so they need no sorting: they form a partition before all others.
_EMPTY_PART = -1
# With fewer pieces per sequence than this, whether one more fits determines how much capacity is wasted.
_MANY_PIECES = 8


class _SortedRun(NamedTuple):
    """Consecutive rows of the same size and kind within one sorted partition, starting at `first_place`."""

    part: int
    size: int
    is_piece: bool
    first_place: int
    rows: int


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` so that no sequence's total `length` exceeds `capacity`.

    Pieces are contiguous from offset 0. Sequence ids are arbitrary, and the placement of equal-length pieces depends
    on input order. Existing `sequence_id` and `offset` columns are replaced, and all others are preserved.
    Duplicate rows are separate pieces. Rows whose length is null, below 1 or above the capacity get nulls.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1; got {capacity}")
    size = col("length").cast("long").alias("size")
    indexed = materialize(
        pieces.select(
            struct("*").alias("row"), size, monotonically_increasing_id().alias("id")
        )
    )
    # A full-length piece fills its own sequence. These get odd sequence ids, and shared sequences get even ones.
    placements = [
        indexed.where(col("size") == capacity).select(
            "id", 2 * col("id") + 1, lit(0).cast("long")
        )
    ]

    pending = indexed.where(col("size").between(1, capacity - 1)).select(
        "id", "size", lit(True).alias("is_piece")
    )
    num_opened, finished = 0, pending.isEmpty()
    while not finished:
        ranked, runs = _range_sort(pending)
        num_needed = _min_sequences_needed(runs, capacity)
        empty_sequences = pieces.sparkSession.range(
            num_opened, num_opened + num_needed
        ).withColumns(
            {
                "size": lit(capacity),
                "is_piece": lit(False),
                "part": lit(_EMPTY_PART),
                "place": col("id"),
            }
        )
        plan, finished = _plan_sweep(
            [_SortedRun(_EMPTY_PART, capacity, False, num_opened, num_needed), *runs]
        )
        placed, pending = _run_sweep(ranked.unionByName(empty_sequences), plan)
        placements.append(
            placed.select("id", 2 * col("gap_id"), capacity - col("room"))
        )
        num_opened += num_needed

    all_placements = union_by_name(
        df.toDF("id", "sequence_id", "offset") for df in placements
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed.join(all_placements, "id", "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its token `ids` and the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _range_sort(df: DataFrame) -> tuple[DataFrame, list[_SortedRun]]:
    """Add `part` and `place` in sweep order and collect the runs. Rows are materialized so a retry cannot renumber them."""
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    ranked = materialize(
        df.orderBy(desc("size"), "is_piece", "id").withColumns(position_columns)
    )
    counts = ranked.groupBy("part", "size", "is_piece").agg(F.min("place"), count("*"))
    return ranked, sorted(
        (_SortedRun(*row) for row in counts.collect()), key=lambda run: run.first_place
    )


def _min_sequences_needed(runs: list[_SortedRun], capacity: int) -> int:
    """Return a lower bound, by total size and by count, on the new sequences needed for the longest pending pieces.

    These are the pieces that fit into a sequence as many times as the longest one or, if that is `_MANY_PIECES` or more,
    all pieces over half its length. Shorter pieces open no sequences yet, as they may fit the gaps left by longer ones.
    """
    pending, gaps = Counter(), Counter()
    for run in runs:
        (pending if run.is_piece else gaps)[run.size] += run.rows
    gap_sizes, gap_counts = np.array([list(gaps), list(gaps.values())], np.int64)
    longest = max(pending)
    num_needed = 0
    num_pieces = 0
    total_size = 0
    per_sequence = capacity // longest
    size_cutoff = (
        capacity // (per_sequence + 1) if per_sequence < _MANY_PIECES else longest // 2
    )
    for size in sorted((size for size in pending if size > size_cutoff), reverse=True):
        num_pieces = num_pieces + pending[size]
        total_size = total_size + size * pending[size]
        excess_pieces = num_pieces - int(gap_counts @ (gap_sizes // size))
        excess_size = total_size - int(
            gap_counts @ np.where(gap_sizes >= size, gap_sizes, 0)
        )
        num_needed = max(
            num_needed,
            -(-excess_pieces // (capacity // size)),
            -(-excess_size // capacity),
        )
    return num_needed


def _plan_sweep(runs: list[_SortedRun]) -> tuple[pa.Table, bool]:
    """Return the stack state for each run, and whether this sweep places every piece.

    `depth` is the stack depth before the run, and `floor` is the minimum depth from the end of the run onward. A gap
    is pushed `slots` times: the number of times it can hold the longest pending piece that fits it. A new `pile`
    starts whenever the stack is empty, which avoids skew from all the low depths landing in a few tasks.
    """
    part, size, is_piece, first_place, row_counts = map(np.array, zip(*runs))
    piece_sizes = np.unique(size[is_piece])
    longest_fitting = piece_sizes[
        np.maximum(np.searchsorted(piece_sizes, size, side="right") - 1, 0)
    ]
    slots = size // longest_fitting
    balance = np.cumsum(np.where(is_piece, -row_counts, slots * row_counts))
    depth_after = balance - np.minimum.accumulate(np.minimum(balance, 0))
    depth = np.append(0, depth_after[:-1])
    plan = {
        "part": part,
        "size": size,
        "is_piece": is_piece,
        "first_place": first_place,
        "slots": slots,
        "depth": depth,
        "pile": np.cumsum(depth == 0),
        "floor": np.minimum.accumulate(depth_after[::-1])[::-1],
    }
    return pa.table(plan), bool(balance.min() >= 0)


def _run_sweep(ranked: DataFrame, plan: pa.Table) -> tuple[DataFrame, DataFrame]:
    """Return the placed pieces, with their `gap_id` and `room` (free space before placement), and the next step's rows."""
    broadcast_plan = broadcast(
        ranked.sparkSession.createDataFrame(plan).where(col("slots") > 0)
    )
    with_plan = ranked.join(broadcast_plan, ["part", "size", "is_piece"])
    rank = col("place") - col("first_place")
    stack_top = col("depth") + when(col("is_piece"), -rank).otherwise(
        (rank + 1) * col("slots")
    )
    # Levels at or below the floor are never popped. For a piece, such a level means the stack is empty.
    is_matched = stack_top > col("floor")
    levels = sequence(greatest(stack_top - col("slots"), "floor") + 1, stack_top)

    level_window = Window.partitionBy("pile", "level").orderBy(desc("size"), "is_piece")
    gap_window = Window.partitionBy("gap_id").orderBy(desc("size"), "id")
    placed = materialize(
        with_plan.where(is_matched)
        .withColumn("level", explode(levels))
        .withColumns(
            {
                "gap_id": lag("id").over(level_window),
                "gap": lag("size").over(level_window),
            }
        )
        .where("is_piece")
        .withColumn("room", col("gap") - F.sum("size").over(gap_window) + col("size"))
        .select(
            "id",
            "size",
            "gap_id",
            "room",
            lead("id").over(gap_window).isNull().alias("last"),
        )
    )
    remaining_gaps = placed.where(col("last") & (col("room") > col("size"))).select(
        col("gap_id").alias("id"),
        (col("room") - col("size")).alias("size"),
        lit(False).alias("is_piece"),
    )
    return placed, with_plan.where(~is_matched).select(
        remaining_gaps.columns
    ).unionByName(remaining_gaps)
