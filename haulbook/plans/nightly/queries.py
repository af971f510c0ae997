"""Predefined nightly queries over a snapshot folder. Each runs in its own scratch warehouse."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulbook.operators.joins import union_by_name
from haulbook.plans.billing.balances import balance_due
from haulbook.plans.nightly import end_of_day, housekeeping, notices
from haulbook.plans.runs import create_single_row_df
from haulbook.presets import RUN_DATE, SNAPSHOT_TIME
from haulbook.sources.warehouse import Warehouse


def end_of_day_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full nightly batch and return its summary."""
    return end_of_day.run_end_of_day(
        Warehouse.scratch(spark, folder), run_date=RUN_DATE
    )


def end_of_day_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a restart: stop the batch after two steps, resume it, then rerun it."""
    root = Warehouse.scratch(spark).root
    step_results = []
    for attempt, max_steps in enumerate([2, None, None], start=1):
        store = Warehouse(spark, root, folder)
        reports = list(islice(end_of_day.run_steps(store, RUN_DATE), max_steps))
        invoice_count = store["invoices"].count()
        step_results += [
            create_single_row_df(
                spark,
                attempt=lit(attempt),
                step=report.step,
                outcome="ran" if report.ran else "skipped",
                rows_affected=report.tally.rows_affected if report.ran else 0,
                invoices_stored=invoice_count,
            )
            for report in reports
        ]
    return union_by_name(step_results)


def nightly_auto_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoices the nightly batch creates for the past week's deliveries."""
    return end_of_day.bill_deliveries(
        Warehouse.scratch(spark, folder), run_date=RUN_DATE
    ).rows.select(
        "order_id",
        "invoice_id",
        "customer_id",
        "idempotency_key",
        "invoice_date",
        "due_date",
        "sub_total",
        "discount_amount",
        "total_amount",
        "status",
        "created_by",
    )


def nightly_overdue_marking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice's status before and after overdue invoices are marked."""
    store = Warehouse.scratch(spark, folder)
    before = store["invoices"].select("invoice_id", col("status").alias("old_status"))
    end_of_day.mark_overdue_invoices(store, run_date=RUN_DATE)
    return before.join(store["invoices"], "invoice_id").select(
        "invoice_id",
        "customer_id",
        "old_status",
        "status",
        (col("status") != col("old_status")).alias("changed"),
        balance_due().alias("balance_due"),
    )


def nightly_driver_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's status before and after the nightly reset."""
    store = Warehouse.scratch(spark, folder)
    before = store["drivers"].select("driver_id", col("status").alias("old_status"))
    actions = end_of_day.recover_drivers(store, run_date=RUN_DATE).rows
    after = before.join(store["drivers"], "driver_id").join(
        actions, "driver_id", "left"
    )
    return after.select("driver_id", "old_status", "status", "action").fillna(
        {"action": "none"}
    )


def stale_order_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stale order job twice for the same date and return the notice log."""
    store = Warehouse.scratch(spark, folder)
    notices.notify_stale_orders(store, as_of=SNAPSHOT_TIME)
    notices.notify_stale_orders(store, as_of=SNAPSHOT_TIME)
    return store[notices.STALE_ORDER_NOTICES]


def nightly_ops_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily billing, order and driver metrics."""
    return notices.summarize_operations(
        Warehouse.scratch(spark, folder), run_date=RUN_DATE
    ).drop("run_date")


def archive_old_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Archive closed orders older than a year and return the archive table."""
    store = Warehouse.scratch(spark, folder)
    housekeeping.archive_orders(store, as_of=SNAPSHOT_TIME)
    return store[housekeeping.ORDERS_ARCHIVE]


def integrity_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integrity repairs applied to items, drivers and vehicles."""
    return housekeeping.repair_integrity(Warehouse.scratch(spark, folder)).rows
