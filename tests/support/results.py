"""Helpers for collecting and comparing test results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from haulbook import Warehouse
from haulbook.limits import MAX_GROUP_ROWS, IDS_PER_PARTITION, SMALL_TABLE_BYTES
from haulbook.operators.threads import run_concurrently
from haulbook.sources import schemas
from haulbook.sources.files import SharedPath


def values(rows: DataFrame, *columns: str) -> list:
    """Collect `columns` sorted by the DataFrame's first column, as tuples or as scalars for a single column."""
    collected = (
        rows.coalesce(1)
        .sortWithinPartitions(rows.columns[0])
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in collected]


def bag(rows: Iterable) -> Counter:
    """Return the rows as a multiset, with nested values converted to tuples and floats rounded to eight decimals."""
    return Counter(map(_normalize_value, rows))


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual, expected = bag(actual), bag(expected)
    assert sorted(actual - expected, key=str) == sorted(expected - actual, key=str)


def run_sql(snapshot_dir: object, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a snapshot directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{snapshot_dir}/{name}.parquet')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_tables(store: Warehouse, *names: str) -> dict[str, Counter]:
    """Collect each named table as a multiset of rows. Defaults to all tables."""
    names = names or list(store)
    return dict(
        zip(
            names,
            map(
                bag,
                run_concurrently(store.spark, (store[name].collect for name in names)),
            ),
        )
    )


def run_and_assert_idempotent(
    job: Callable[..., DataFrame], store: Warehouse, **options: object
) -> DataFrame:
    """Run a request job, assert that replaying the same requests is a no-op, and return the first run's decisions."""
    decisions_df = job(store, store["write_requests"], **options)
    after_first_run = collect_tables(store)
    assert job(store, store["write_requests"], **options).isEmpty()
    assert collect_tables(store) == after_first_run
    return decisions_df


@contextmanager
def crash_at_commit(number: int = 1) -> Iterator[None]:
    """Simulate a crash in the block's `number`th commit, after its data is written but before it is published."""
    original_publish = SharedPath.publish_text
    commit_counter = count(1)

    def publish_or_crash(path: SharedPath, text: str) -> None:
        if next(commit_counter) == number:
            raise ConnectionError("simulated crash")
        original_publish(path, text)

    with patch.object(SharedPath, "publish_text", publish_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, changed: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_data_paths(
    spark: SparkSession, max_group_rows: int = 4, partition_ids: int = 100
) -> AbstractContextManager:
    """Force the large-data code paths by lowering the skew threshold and disabling small-table optimizations."""
    limits = {
        MAX_GROUP_ROWS.key: max_group_rows,
        SMALL_TABLE_BYTES.key: 0,
        IDS_PER_PARTITION.key: partition_ids,
    }
    return settings(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1})


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 8) if isinstance(value, float) else value
