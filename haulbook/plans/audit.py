"""Build and append audit log entries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from haulbook.functions.clock import timestamp_literal
from haulbook.functions.columns import ColumnOrName, to_column
from haulbook.functions.text import format_template
from haulbook.operators.joins import union_by_name
from haulbook.operators.numbering import with_position
from haulbook.plans.requests import SYSTEM_USER, requesting_user
from haulbook.sources.warehouse import Transaction

AUDIT_LOG = "audit_log"
BATCH_USER = "batch"


def with_job_metadata(
    df: DataFrame, run_at: datetime, user: str = SYSTEM_USER
) -> DataFrame:
    """Add request metadata to job-generated rows: a null request id, the timestamp and the user."""
    metadata = {
        "request_id": lit(None).cast("bigint"),
        "requested_at": timestamp_literal(run_at),
        "requested_by": lit(user),
    }
    return df.withColumns(metadata)


def build_entries(
    requests: DataFrame,
    table_name: str,
    action: str,
    record_id: ColumnOrName,
    new_values: Column,
    old_values: Column | None = None,
) -> DataFrame:
    """Build one audit entry per row, using the timestamp and user of the originating request."""
    return requests.select(
        lit(table_name).alias("table_name"),
        to_column(record_id).cast("bigint").alias("record_id"),
        lit(action).alias("action"),
        lit(old_values).cast("string").alias("old_values"),
        new_values.alias("new_values"),
        requesting_user().alias("changed_by"),
        col("requested_at").alias("changed_date"),
        "request_id",
    )


def build_order_update_entries(changes: DataFrame) -> DataFrame:
    """Build audit entries for order updates that change the status or cost, treating a null cost as 0.

    `changes` has `status_before`, `status_after`, `cost_before` and `cost_after` for an `order_id`.
    """
    status_changed = col("status_before") != col("status_after")
    changed = changes.where(
        status_changed | (zeroifnull("cost_before") != zeroifnull("cost_after"))
    )
    return build_entries(
        changed,
        "Orders",
        "UPDATE",
        "order_id",
        _format_order_values("after"),
        _format_order_values("before"),
    )


def append_entries(tx: Transaction, *batches: DataFrame) -> None:
    """Append entries to the audit log, assigning new log ids in chronological order."""
    order = [
        "changed_date",
        "request_id",
        "table_name",
        "record_id",
        "action",
        "old_values",
        "new_values",
    ]
    numbered = with_position(union_by_name(batches), order, "log_id").drop("request_id")
    tx.append(
        AUDIT_LOG,
        numbered.withColumn("log_id", col("log_id") + tx.highest_id(AUDIT_LOG)),
        ["log_id"],
    )


def append_batch_event(
    tx: Transaction, action: str, message: str, event_time: datetime
) -> None:
    """Append a single audit entry recording a batch job's progress."""
    event = with_job_metadata(
        tx.spark.range(1, numPartitions=1), event_time, BATCH_USER
    )
    entry = build_entries(event, "SYSTEM", action, lit(0), lit(message)).drop(
        "request_id"
    )
    log_id = lit(tx.highest_id(AUDIT_LOG) + 1).cast("bigint")
    tx.append(AUDIT_LOG, entry.select(log_id.alias("log_id"), "*"))


def _format_order_values(suffix: str) -> Column:
    cost = coalesce(F.round(f"cost_{suffix}", 2).cast("string"), lit("NULL"))
    return format_template(
        "Status={status};TotalCost={cost}", status=col(f"status_{suffix}"), cost=cost
    )
