"""Predefined reports over a snapshot folder, evaluated as of the snapshot time."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.plans.reports import (
    drivers,
    history,
    quality,
    receivables,
    revenue,
    shipments,
)
from haulbook.presets import RUN_DATE, SNAPSHOT_TIME
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse


def shipment_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public tracking view for all shipments."""
    return shipments.tracking(Snapshot(spark, folder))


def current_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest shipment for each in-progress order."""
    return shipments.current_shipments(Snapshot(spark, folder))


def dispatch_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return all active shipments, overdue ones first."""
    return shipments.board(Snapshot(spark, folder), as_of=SNAPSHOT_TIME)


def delayed_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return all delayed shipments with contact details."""
    return shipments.delays(Snapshot(spark, folder), as_of=SNAPSHOT_TIME)


def daily_shipment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operations summary for each day."""
    return shipments.daily_summary(Snapshot(spark, folder))


def daily_failed_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed shipments for each day."""
    return shipments.daily_failures(Snapshot(spark, folder))


def delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery time quantiles for each lane."""
    return shipments.lane_quantiles(Snapshot(spark, folder))


def operations_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operations dashboard KPIs."""
    return shipments.dashboard(Snapshot(spark, folder), as_of=SNAPSHOT_TIME)


def available_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return assignable drivers across all home bases."""
    return drivers.availability(Snapshot(spark, folder), as_of=SNAPSHOT_TIME)


def driver_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's month-to-date schedule."""
    return drivers.schedule(
        Snapshot(spark, folder), first_day=RUN_DATE.replace(day=1), last_day=RUN_DATE
    )


def driver_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employed driver's performance metrics for the trailing month."""
    return drivers.performance(Snapshot(spark, folder), end=SNAPSHOT_TIME)


def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly scorecards for each employed driver."""
    return drivers.scorecards(Snapshot(spark, folder))


def driver_hours_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's daily driving time, flagging days over the limit."""
    return drivers.driving_hours(Snapshot(spark, folder))


def invoice_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per invoice with its customer, route and payments."""
    return receivables.invoice_records(Snapshot(spark, folder))


def outstanding_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return all open invoices, most overdue first."""
    return receivables.collections_list(Snapshot(spark, folder), today=RUN_DATE)


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's outstanding balance by aging bucket."""
    return receivables.aging(Snapshot(spark, folder), today=RUN_DATE)


def invoice_payment_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices whose paid amount does not match their payments."""
    return receivables.payment_mismatches(Snapshot(spark, folder))


def order_to_cash_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's order-to-cash cycle, from booking to full payment."""
    return receivables.order_to_cash(Snapshot(spark, folder))


def revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for the last six months at every time grain."""
    return revenue.revenue_by_period(
        Snapshot(spark, folder), end=SNAPSHOT_TIME, grains=list(revenue.GRAINS)
    )


def revenue_rollup_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by day, month, year and overall, rolled up from stored daily summaries."""
    store = Warehouse.scratch(spark, folder)
    revenue.summarize_daily_revenue(store)
    return revenue.revenue_rollup(store)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers for the last three months."""
    return revenue.best_customers(Snapshot(spark, folder), end=SNAPSHOT_TIME)


def unbilled_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries that were never invoiced, with the cause."""
    return revenue.missed_billing(Snapshot(spark, folder), today=RUN_DATE)


def discount_double_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices where a discount was applied twice."""
    return revenue.doubled_discounts(Snapshot(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status history, with the time spent in each status."""
    return history.status_stays(Snapshot(spark, folder))


def settings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each setting."""
    return history.setting_versions(Snapshot(spark, folder))


def nightly_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nightly batch outcome for each run date covered by the audit log."""
    return history.nightly_runs(Snapshot(spark, folder))


def data_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run all data quality checks and return their findings."""
    return quality.check_quality(Warehouse.scratch(spark, folder)).rows
