"""Spark session configuration that the jobs rely on."""

import gc

from pyspark.sql import SparkSession

# These affect performance only, never results, and can be set on a running session.
TUNING_CONFIG = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which makes pricing or parsing wide rows three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SESSION_DEFAULTS = {
    **TUNING_CONFIG,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs rerun the same plans in every iteration, and have more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("haulbook").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_tuning(spark: SparkSession) -> None:
    """Apply `TUNING_CONFIG` to an existing session without overriding values that are already set."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def release_finished_plans(spark: SparkSession) -> None:
    """Trigger garbage collection to free the plans, broadcasts and shuffle files of unreferenced queries.

    Spark cleans these up only after a driver GC, which it requests just every 30 minutes. Over hundreds of
    consecutive queries the JVM grows its heap instead, so long-running jobs call this between steps.
    """
    gc.collect()
    spark._jvm.System.gc()
