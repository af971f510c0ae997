"""Join helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

MAX_BROADCAST_ROWS = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that was just aggregated to one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate is already partitioned by its key and would not be reshuffled, leaving
    the hot key in a single task. Wrapping the join key in a no-op expression hides that partitioning,
    so Spark either broadcasts `lookup_df` if it is small, or shuffles it and can split skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`. Either side may be skewed."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key is null or does not occur in `right`. Either side may be skewed."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` has few enough rows to broadcast, assuming the rows are narrow."""
    return df.offset(MAX_BROADCAST_ROWS).isEmpty()


def in_key_range(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate on `key` from its min and max in `keys_df`. Unlike a join, it allows data skipping."""
    min_key, max_key = keys_df.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    key_type = keys_df.schema[key].dataType
    return col(key).between(lit(min_key).cast(key_type), lit(max_key).cast(key_type))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
