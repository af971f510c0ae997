"""Helpers for inspecting Spark physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

# Matches Cartesian products, nested loop joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    match = UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
    assert not match, f"this does not scale: {match[0]}"


@contextmanager
def only_scalable_writes() -> Iterator[None]:
    """Assert that every Parquet write in the block has a scalable plan, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield
