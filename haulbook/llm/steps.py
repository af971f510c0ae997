"""Checkpointing that limits a multi-step job's disk usage to that of its largest step."""

from pyspark.sql import DataFrame

from haulbook.operators.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)
