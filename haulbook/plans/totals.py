"""Aggregate tables that are updated incrementally with each batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from haulbook.operators.scratch import materialize
from haulbook.sources.warehouse import Transaction


def upsert_aggregates(
    tx: Transaction,
    table: str,
    deltas_df: DataFrame,
    *key: str,
    **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Merge deltas into the table by key, using each column's aggregate function. Return the upserted rows."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    if table not in tx:
        return tx.replace(table, aggregate_by_key(deltas_df), key).rows()
    deltas_df = materialize(aggregate_by_key(deltas_df))
    existing_df = tx.near(deltas_df, key[0])[table].join(
        deltas_df, list(key), "left_semi"
    )
    updated_df = materialize(aggregate_by_key(deltas_df.unionByName(existing_df)))
    tx.upsert(table, updated_df)
    return updated_df
