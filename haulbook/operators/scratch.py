"""Truncate lineage by writing intermediate tables to the cluster's shared checkpoint directory.

Materialized tables survive executor loss and give the planner accurate sizes for downstream joins.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.files import SharedPath

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="haulbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root, registering it with the active scratch scope, if any."""
    path = f"{get_scratch_root(spark).rstrip('/')}/haulbook/{label}-{uuid.uuid4().hex}"
    scoped_paths = _folders_in_scope.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized = materialize(rows)
    return materialized, materialized.count()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. DataFrames backed by them become unreadable."""
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            SharedPath(spark, path).remove()
