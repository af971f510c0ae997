"""Reconstruct change history from free-text audit log entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    sequence,
    split,
    substr,
    substring_index,
    when,
)

from haulbook.functions.clock import MICROS_PER_SECOND, micros_between
from haulbook.functions.columns import integer_divide
from haulbook.operators.ordered import OrderedGroups, next_non_null, previous_non_null
from haulbook.operators.scratch import materialize
from haulbook.sources.snapshot import Tables

STATUS_LABEL = "Status="


def parse_status_log(tables: Tables) -> DataFrame:
    """Parse audit entries that set an order's `status`, including the `old_status` where present."""
    return (
        _order_updates(tables)
        .select(
            "log_id",
            "order_id",
            _parse_status("old_values").alias("old_status"),
            _parse_status("new_values").alias("status"),
            "changed_date",
        )
        .dropna(subset=["order_id", "status"])
    )


def status_stays(tables: Tables) -> DataFrame:
    """Compute the time each order spent in each status and flag gaps in the audit trail."""
    intervals = _build_change_history(
        parse_status_log(tables), "order_id", "status", unparsed=_order_updates(tables)
    )
    has_gap = isnotnull("value_before") & ~col("old_status").eqNullSafe(
        col("value_before")
    )
    return intervals.select(
        "log_id",
        "order_id",
        "status",
        col("changed_date").alias("entered_at"),
        col("valid_to").alias("left_at"),
        integer_divide(
            micros_between("changed_date", "valid_to"), MICROS_PER_SECOND
        ).alias("seconds_in_status"),
        has_gap.alias("gap_before"),
    )


def setting_versions(tables: Tables) -> DataFrame:
    """Return each setting's version history (SCD Type 2), with validity intervals and who made each change."""
    new_values = col("new_values")
    key_value = split(new_values, "=", 2)
    entries = tables["audit_log"].where(
        (col("table_name") == "SystemSettings") & new_values.contains("=")
    )
    settings = entries.select(
        "log_id",
        key_value[0].alias("setting_key"),
        key_value[1].alias("setting_value"),
        "changed_by",
        "changed_date",
    )
    versions = _build_change_history(
        materialize(settings), "setting_key", "setting_value"
    )
    return versions.withColumnRenamed("changed_date", "valid_from").drop("value_before")


def nightly_runs(tables: Tables) -> DataFrame:
    """Return the batch outcome (completed, aborted or never started) for each date from the first to the last run."""
    action = col("action")
    changed_date = col("changed_date")
    run_date = (
        regexp_extract("new_values", r"\ARunDate=(\d{4}-\d\d-\d\d)\z", 1)
        .try_cast("date")
        .alias("run_date")
    )
    entries = tables["audit_log"].where(action.isin("EOD_START", "EOD_COMPLETE"))
    logged_runs = entries.groupBy(run_date).agg(
        count_if(action == "EOD_START").alias("attempts"),
        F.min(when(action == "EOD_START", changed_date)).alias("started_at"),
        F.min(when(action == "EOD_COMPLETE", changed_date)).alias("completed_at"),
    )
    date_range = logged_runs.agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("nights")
    )
    runs_by_date = (
        date_range.select(explode("nights").alias("run_date"))
        .join(logged_runs, "run_date", "left")
        .fillna({"attempts": 0})
    )
    outcome = when(isnotnull("completed_at"), "completed").when(
        col("attempts") > 0, "broke_off"
    )
    return runs_by_date.withColumn("outcome", outcome.otherwise("never_started"))


def _order_updates(tables: Tables) -> DataFrame:
    updates = tables["audit_log"].where(
        (col("table_name") == "Orders") & (col("action") == "UPDATE")
    )
    return updates.withColumnRenamed("record_id", "order_id")


def _parse_status(column: str) -> Column:
    status = substr(substring_index(column, ";", 1), lit(len(STATUS_LABEL) + 1))
    return when(
        col(column).startswith(STATUS_LABEL) & col(column).contains(";"),
        nullif(status, lit("")),
    )


def _build_change_history(
    entries: DataFrame,
    key_column: str,
    value_column: str,
    unparsed: DataFrame | None = None,
) -> DataFrame:
    """Keep entries that change their key's value, adding `value_before` and the next change time as `valid_to`."""
    return (
        OrderedGroups.of(
            entries, [key_column], ["changed_date", "log_id"], superset=unparsed
        )
        .scan(value_before=previous_non_null(value_column))
        .where(~col(value_column).eqNullSafe(col("value_before")))
        .scan(valid_to=next_non_null("changed_date"))
        .rows.select(*entries.columns, "value_before", "valid_to")
    )
