"""Split a lookup table of any size into size-bounded blocks for broadcasting."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct, to_json, xxhash64

from haulbook.operators.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20


def iter_bounded_blocks(
    df: DataFrame, row_bytes: Column, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct rows in blocks of at most `max_bytes`, checking each block's size before collecting it.

    A row that exceeds the limit gets its own block. Empty input yields no blocks.
    """

    def split(block_df: DataFrame, depth: int) -> Iterator[pa.Table]:
        row_count, total_bytes = block_df.agg(count("*"), F.sum(row_bytes)).first()
        if row_count > 1 and total_bytes > max_bytes:
            block_df = materialize(block_df)
            num_buckets = min(total_bytes // max_bytes + 1, row_count)
            bucket = pmod(xxhash64(lit(depth), to_json(struct("*"))), num_buckets)
            for index in range(num_buckets):
                yield from split(block_df.where(bucket == index), depth + 1)
        elif row_count:
            yield block_df.toArrow()

    return split(df.distinct(), 0)
