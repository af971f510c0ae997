"""Run vectorized Arrow and NumPy code on executors over size-bounded slices of text."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from haulbook.llm.documents import sanitize_text
from haulbook.llm.kernels.arrays import run_start_mask, lengths_to_offsets
from haulbook.operators.scratch import get_scratch_root
from haulbook.sources.files import SharedPath

# The kernels use tens of bytes of memory per input byte.
SLICE_BYTES = 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per application, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = SharedPath(
        spark,
        f"{get_scratch_root(spark).rstrip('/')}/haulbook/library-{uuid.uuid4().hex}.zip",
    )
    path.publish(buffer.getvalue())
    spark.sparkContext.addPyFile(path.absolute())
    _contexts_with_library.add(spark.sparkContext)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over contiguous row slices of about `slice_bytes` bytes each. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // slice_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields mappings from column name to values."""
    distribute_library(df.sparkSession)
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [_to_arrow_array(columns[field.name], field.type) for field in fields],
                schema=fields,
            )

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows. Slices are sized by the `text` column, which must not contain nulls."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"], slice_bytes)
        )

    return map_partitions(df, process_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column, treating nulls as empty strings."""
    distribute_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slices(texts: pa.Array) -> pa.Array:
        results = (
            _to_arrow_array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    udf = arrow_udf(process_slices, return_type)
    return lambda text: udf(sanitize_text(text))


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
