"""Job run metadata: metrics, checkpoints and cutover check results."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from haulbook.functions.columns import as_map
from haulbook.functions.money import to_money
from haulbook.sources.warehouse import Transaction, Warehouse

JOB_CHECKPOINTS = "job_checkpoints"
CUTOVER_GATES = "cutover_gates"


@dataclass(frozen=True)
class Tally:
    """Metrics for a single job run."""

    rows_affected: int = 0
    errors: int = 0
    amount: Decimal = Decimal(0)
    counts: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class JobResult:
    """The rows a job affected (or would affect, in a dry run) and its metrics."""

    rows: DataFrame = field(repr=False)
    tally: Tally


@dataclass(frozen=True)
class Verdict:
    """Whether the legacy and new systems match well enough to cut over, along with the divergent rows."""

    rows: DataFrame = field(repr=False)
    compared: int
    divergences: int
    passed: bool


def create_single_row_df(
    spark: SparkSession, **values: Column | str | date | Decimal | int | bool
) -> DataFrame:
    """Create a single-row DataFrame of literals, casting integers to bigint and decimals to the money type."""
    return spark.range(1, numPartitions=1).select(
        *(_to_literal(value).alias(name) for name, value in values.items())
    )


def record_checkpoint(
    tx: Transaction, job: str, run_date: date, metrics: Tally
) -> None:
    """Record that the job completed. The checkpoint commits atomically with the job's writes."""
    checkpoint_df = create_single_row_df(
        tx.spark,
        job=job,
        run_date=run_date,
        rows_affected=metrics.rows_affected,
        errors=metrics.errors,
        amount=metrics.amount,
        counts=as_map(metrics.counts).cast("map<string,bigint>"),
        started_at=tx.started_at,
        finished_at=datetime.now(UTC),
    )
    tx.append(JOB_CHECKPOINTS, checkpoint_df, ["job", "started_at"])


def get_completed_job_metrics(store: Warehouse, run_date: date) -> dict[str, Tally]:
    """Return the metrics of each job's latest completed run for `run_date`."""
    if JOB_CHECKPOINTS not in store:
        return {}
    metrics_struct = struct("rows_affected", "errors", "amount", "counts")
    checkpoints_df = store[JOB_CHECKPOINTS].where(col("run_date") == run_date)
    latest_df = checkpoints_df.groupBy("job").agg(max_by(metrics_struct, "finished_at"))
    return {job: Tally(**metrics.asDict()) for job, metrics in latest_df.collect()}


def record_cutover_check(
    tx: Transaction,
    check: str,
    divergent_df: DataFrame,
    compared: int,
    min_compared: int = 0,
) -> Verdict:
    """Upsert the result of a check, which passes with at least `min_compared` comparisons and no divergences."""
    divergences = divergent_df.count()
    passed = compared >= min_compared and divergences == 0
    tx.upsert(
        CUTOVER_GATES,
        create_single_row_df(
            tx.spark,
            check=check,
            compared=compared,
            divergences=divergences,
            passed=passed,
        ),
    )
    return Verdict(divergent_df, compared, divergences, passed)


def _to_literal(value: Column | str | date | Decimal | int | bool) -> Column:
    if isinstance(value, Decimal):
        return to_money(value)
    return lit(value).cast("bigint") if type(value) is int else lit(value)
