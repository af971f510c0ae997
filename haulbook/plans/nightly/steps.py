"""Nightly batch steps. Each selects the rows that still need processing, so reruns are idempotent."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from haulbook.functions.clock import timestamp_literal, hours_between
from haulbook.functions.money import money_sum
from haulbook.functions.text import format_template
from haulbook.operators.joins import anti_join
from haulbook.operators.scratch import materialize
from haulbook.plans import audit
from haulbook.plans.billing.invoicing import (
    BILLING_INPUTS,
    draft_invoices,
    issue_invoices,
    uninvoiced,
)
from haulbook.plans.dispatch.fleet import active_shipments
from haulbook.plans.orders.views import STALE_AFTER_HOURS
from haulbook.plans.runs import JobResult, Tally
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Transaction

AUTO_BILLING_DAYS = 7
AUTO_BILLING_USER = "EOD_BATCH"
AUTO_BILLING_LOG = "auto_billing_log"
OVERDUE_ELIGIBLE_STATUSES = ["Draft", "Sent", "PartialPaid"]

Step = Callable[[Transaction, datetime, bool], JobResult]


def delivered_orders(tables: Tables) -> DataFrame:
    return tables["freight_orders"].where(col("status") == "Delivered")


def shipped_recently(run_date: date) -> Column:
    return col("shipped_date") >= timestamp_literal(
        run_date - timedelta(days=AUTO_BILLING_DAYS)
    )


def is_past_due(run_date: date) -> Column:
    return (col("due_date") < timestamp_literal(run_date)) & (
        col("paid_amount") < col("total_amount")
    )


def is_stale(run_date: date) -> Column:
    """Match pending orders older than `STALE_AFTER_HOURS` at the start of the run date."""
    return (col("status") == "Pending") & (
        col("order_date")
        < timestamp_literal(run_date - timedelta(hours=STALE_AFTER_HOURS))
    )


def auto_bill(tx: Transaction, as_of: datetime, dry_run: bool) -> JobResult:
    """Invoice recent deliveries that have no invoice. Orders with an unknown customer count as errors."""
    recent_deliveries = delivered_orders(tx).where(
        ~col("is_billed") & shipped_recently(as_of.date())
    )
    uninvoiced_orders = uninvoiced(
        tx.near(recent_deliveries, "order_id"), recent_deliveries
    )
    customer_types = tx["freight_customers"].select("customer_id", "customer_type")
    uninvoiced_orders = materialize(
        uninvoiced_orders.join(customer_types, "customer_id", "left").select(
            *BILLING_INPUTS
        )
    )
    unbillable = uninvoiced_orders.where(isnull("customer_type"))
    billable = uninvoiced_orders.where(isnotnull("customer_type")).withColumns(
        {
            "invoice_date": timestamp_literal(as_of),
            "created_by": lit(AUTO_BILLING_USER),
            "idempotency_key": format_template(
                "auto-bill:{order_id}:{day}", day=lit(as_of.date())
            ),
        }
    )
    invoices = draft_invoices(tx, billable) if dry_run else issue_invoices(tx, billable)
    count, amount = invoices.agg(F.count("*"), money_sum("total_amount")).first()
    metrics = Tally(rows_affected=count, errors=unbillable.count(), amount=amount)
    if not dry_run:
        tx.append(
            AUTO_BILLING_LOG,
            invoices.select("invoice_id", "order_id", "idempotency_key"),
        )
        if metrics.errors:
            _record_audit_warnings(
                tx,
                unbillable,
                "Orders",
                "order_id",
                "Not billed: the customer is unknown",
                as_of,
            )
    return JobResult(invoices, metrics)


def mark_overdue(tx: Transaction, as_of: datetime, dry_run: bool) -> JobResult:
    """Mark unpaid invoices due before the run date as overdue."""
    invoices = tx["invoices"]
    is_newly_overdue = col("status").isin(OVERDUE_ELIGIBLE_STATUSES) & is_past_due(
        as_of.date()
    )
    overdue_invoices = invoices.where(is_newly_overdue).withColumn(
        "status", lit("Overdue")
    )
    newly_overdue_count, already_overdue_count = invoices.agg(
        count_if(is_newly_overdue), count_if(col("status") == "Overdue")
    ).first()
    if newly_overdue_count and not dry_run:
        tx.upsert("invoices", overdue_invoices)
    return JobResult(
        overdue_invoices,
        Tally(
            rows_affected=newly_overdue_count,
            counts={"already_overdue": already_overdue_count},
        ),
    )


def reset_drivers(
    tx: Transaction,
    as_of: datetime,
    dry_run: bool,
    stuck_after_hours: int | None = None,
) -> JobResult:
    """Reset drivers to available if they are off duty, or on route with no active shipment.

    If `stuck_after_hours` is set, on-route drivers are skipped until their last assignment is older than that.
    """
    drivers = tx["drivers"].select("driver_id", "status", "terminated_date")
    off_duty_drivers = drivers.where(
        (col("status") == "OffDuty") & isnull("terminated_date")
    )
    stuck_drivers = anti_join(
        drivers.where(col("status") == "OnRoute"), active_shipments(tx), "driver_id"
    )
    if stuck_after_hours is not None:
        recent_assignments = tx["shipments"].where(
            hours_between("assigned_date", timestamp_literal(as_of))
            <= stuck_after_hours
        )
        stuck_drivers = anti_join(stuck_drivers, recent_assignments, "driver_id")
    actions = off_duty_drivers.select("driver_id", lit("shift_reset").alias("action"))
    actions = materialize(
        actions.union(stuck_drivers.select("driver_id", lit("recovered")))
    )
    counts = {"shift_reset": 0, "recovered": 0} | dict(
        actions.groupBy("action").count().collect()
    )
    if not dry_run:
        tx.update("drivers", actions, status=lit("Available"))
        if counts["recovered"]:
            recovered_drivers = actions.where(col("action") == "recovered")
            _record_audit_warnings(
                tx,
                recovered_drivers,
                "Drivers",
                "driver_id",
                "Recovered: on route without a shipment",
                as_of,
            )
    return JobResult(actions, Tally(rows_affected=sum(counts.values()), counts=counts))


def count_stale(tx: Transaction, as_of: datetime, dry_run: bool) -> JobResult:
    """Count stale pending orders. This step is read-only, so `dry_run` has no effect."""
    stale_orders = tx["freight_orders"].where(is_stale(as_of.date()))
    return JobResult(stale_orders, Tally(rows_affected=stale_orders.count()))


def _record_audit_warnings(
    tx: Transaction,
    df: DataFrame,
    table_name: str,
    key_column: str,
    message: str,
    as_of: datetime,
) -> None:
    audit_source = audit.with_job_metadata(df, as_of, audit.BATCH_USER)
    audit.append_entries(
        tx,
        audit.build_entries(
            audit_source, table_name, "EOD_WARN", key_column, lit(message)
        ),
    )
