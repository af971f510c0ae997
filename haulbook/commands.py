"""Registry of the jobs, reports and streams exposed by the CLI. Keyword-only parameters become options."""

from pyspark.sql import DataFrame

from haulbook.plans import outboxes, settings
from haulbook.plans.billing import balances, discounts, invoicing, payments, statements
from haulbook.plans.customers import accounts, directory
from haulbook.plans.dispatch import assignment, drivers, progress
from haulbook.plans.forecasts import jobs as forecasts
from haulbook.plans.migration import customers, cutover, loading, operations
from haulbook.plans.nightly import end_of_day, housekeeping, notices
from haulbook.plans.orders import intake, transitions, views
from haulbook.plans.pricing import jobs as pricing
from haulbook.plans.pricing import rates
from haulbook.plans.replay import job as replay
from haulbook.plans.reports import drivers as driver_reports
from haulbook.plans.reports import history, quality, receivables, revenue, shipments
from haulbook.sources import catalog
from haulbook.sources.snapshot import Tables
from haulbook.streaming import billing, ingest, monitoring, orders, positions, traffic


def read_table(tables: Tables, *, table: str) -> DataFrame:
    """Read the current contents of a table, such as rejected_requests or dead_letters."""
    return tables[table]


# Jobs that modify the warehouse.
JOBS = [
    end_of_day.run_end_of_day,
    end_of_day.bill_deliveries,
    end_of_day.mark_overdue_invoices,
    end_of_day.recover_drivers,
    notices.notify_stale_orders,
    notices.summarize_operations,
    housekeeping.archive_orders,
    housekeeping.repair_integrity,
    pricing.price_orders,
    pricing.reprice_orders,
    pricing.compare_prices,
    balances.refresh_balances,
    statements.issue_statements,
    revenue.summarize_daily_revenue,
    quality.check_quality,
    cutover.reconcile_balances,
    cutover.compare_order_statuses,
    cutover.compare_daily_reports,
    forecasts.train_transit_times,
    forecasts.train_late_risk,
    loading.export_table,
    loading.import_table,
    catalog.publish_reporting_copy,
    ingest.dismiss_dead_letters,
    settings.change_setting,
]

# Jobs that apply write requests to the warehouse.
REQUEST_JOBS = [
    replay.replay_requests,
    accounts.create_customers,
    accounts.patch_customers,
    accounts.delete_customers,
    intake.create_orders,
    transitions.change_order_statuses,
    transitions.cancel_orders,
    assignment.assign_orders,
    assignment.create_shipments,
    progress.update_shipments,
    progress.complete_shipments,
    progress.fail_shipments,
    drivers.create_drivers,
    drivers.dispatch_drivers,
    drivers.change_driver_statuses,
    drivers.locate_drivers,
    invoicing.create_invoices,
    payments.screen_payments,
    payments.post_payments,
    discounts.apply_discounts,
]

# Jobs that populate the warehouse from a snapshot.
MIGRATIONS = [
    loading.load_snapshot,
    customers.copy_customers,
    customers.sync_customers,
    operations.copy_rates,
    operations.copy_orders,
    operations.copy_billing,
    operations.copy_dispatch,
]

REPORTS = [
    read_table,
    outboxes.outbox_messages,
    directory.customer_record,
    directory.search_customers,
    directory.picklist,
    directory.duplicate_groups,
    views.search_orders,
    views.order_records,
    views.order_parts,
    views.order_history,
    views.order_pages,
    views.pending_queue,
    rates.explain_prices,
    shipments.dashboard,
    shipments.board,
    shipments.tracking,
    shipments.current_shipments,
    shipments.delays,
    shipments.daily_summary,
    shipments.daily_failures,
    shipments.lane_quantiles,
    driver_reports.availability,
    driver_reports.schedule,
    driver_reports.performance,
    driver_reports.scorecards,
    driver_reports.driving_hours,
    statements.statement_lines,
    statements.statement_totals,
    receivables.invoice_records,
    receivables.invoice_parts,
    receivables.collections_list,
    receivables.aging,
    receivables.payment_mismatches,
    receivables.order_to_cash,
    revenue.revenue_by_period,
    revenue.revenue_rollup,
    revenue.best_customers,
    revenue.missed_billing,
    revenue.doubled_discounts,
    history.status_stays,
    history.setting_versions,
    history.nightly_runs,
]

# Maps each consumer to its source tables and an optional transform that builds its input from their streams.
STREAMS = {
    ingest.ingest_events: (["bus_events"], None),
    ingest.divert_bad_events: (["bus_events"], None),
    orders.follow_shipments: (["bus_events"], None),
    orders.enforce_status_rules: (["bus_events"], None),
    billing.invoice_on_delivery: (["bus_events"], None),
    billing.project_balances: (["invoices", "payments"], billing.account_movements),
    positions.track_drivers: (["write_requests"], None),
    monitoring.count_daily_shipments: (["bus_events"], None),
    monitoring.measure_freshness: (["bus_events"], None),
    monitoring.measure_propagation: (["bus_events"], None),
    traffic.count_traffic: (["bus_events"], None),
}
