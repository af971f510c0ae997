from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.plans import assert_scalable_plan, get_physical_plan


@pytest.fixture(autouse=True)
def written_plans() -> Iterator[list[str]]:
    """Capture each intermediate table's physical plan, failing on cross joins or single-partition windows."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable_plan(writer._df)
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
