"""Global row numbering without shuffling the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from haulbook.functions.columns import ColumnOrName
from haulbook.limits import has_small_input
from haulbook.operators.scratch import materialize

# monotonically_increasing_id() stores the per-partition row index in the low 33 bits and the partition id above.
_ROW_BITS = 33


def with_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str = "position",
    reused: bool = False,
) -> DataFrame:
    """Add a consecutive, 1-based row number by `order`, which should have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. They are materialized before
    the partition offsets are computed, so a task retry cannot change the numbering. Small inputs would
    end up in one range anyway, so they are numbered in a single partition and materialized only if `reused`.
    """
    if has_small_input(df):
        numbered = (
            df.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn(name, monotonically_increasing_id() + 1)
        )
        return materialize(numbered) if reused else numbered
    numbered = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_idx = col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    if len(numbered.inputFiles()) == 1:
        return numbered.withColumn(name, row_idx + 1)
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    starts = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    # A string literal takes one JVM call; a list would take one per partition, and there can be thousands.
    partition_starts = split(lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    return numbered.withColumn(name, partition_starts[partition_id] + row_idx)


def top_n(df: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the first `count` rows by `order`, with a `position` column."""
    if count < 1:
        raise ValueError(f"the number of rows must be at least 1; got {count}")
    return with_position(df.orderBy(*order).limit(count), order)
