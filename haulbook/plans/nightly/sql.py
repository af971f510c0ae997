"""DuckDB reference SQL that produces the expected results for the nightly query tests."""

from haulbook.plans.billing.sql import INVOICE_AMOUNTS
from haulbook.plans.pricing.sql import CURRENT_PRICES

NIGHTLY_AUTO_BILLING = f"""
    SELECT order_id,
           (SELECT coalesce(max(invoice_id), 0) FROM invoices) + row_number() OVER (ORDER BY order_id) AS invoice_id,
           customer_id, 'auto-bill:' || order_id || ':2025-09-30' AS idempotency_key, priced_at AS invoice_date,
           priced_at + INTERVAL 30 DAY AS due_date, {INVOICE_AMOUNTS}, 'Draft' AS status, 'EOD_BATCH' AS created_by
    FROM ({CURRENT_PRICES}) o
    WHERE o.status = 'Delivered' AND NOT is_billed AND shipped_date >= TIMESTAMP '2025-09-23'
      AND order_id NOT IN (SELECT order_id FROM invoices)
"""

NIGHTLY_OVERDUE_MARKING = """
    SELECT invoice_id, customer_id, status AS old_status, CASE WHEN changed THEN 'Overdue' ELSE status END AS status,
           changed, (total_amount - paid_amount)::DECIMAL(19, 4) AS balance_due
    FROM (
        SELECT *, (status IN ('Draft', 'Sent', 'PartialPaid') AND due_date < TIMESTAMP '2025-09-30'
                   AND paid_amount < total_amount) IS TRUE AS changed
        FROM invoices
    )
"""

NIGHTLY_DRIVER_RECOVERY = """
    SELECT driver_id, status AS old_status, CASE action WHEN 'none' THEN status ELSE 'Available' END AS status, action
    FROM (
        SELECT *, CASE
            WHEN status = 'OffDuty' AND terminated_date IS NULL THEN 'shift_reset'
            WHEN status = 'OnRoute' AND driver_id NOT IN (
                SELECT driver_id FROM shipments WHERE status IN ('Assigned', 'PickedUp', 'InTransit')
            ) THEN 'recovered' ELSE 'none' END AS action
        FROM drivers
    )
"""

NIGHTLY_FIGURES = f"""
    SELECT count(*) AS orders_billed, coalesce(sum(total_amount), 0)::DECIMAL(19, 4) AS amount_billed,
           (SELECT count(*) FROM ({NIGHTLY_OVERDUE_MARKING}) WHERE changed) AS invoices_overdue,
           (SELECT count(*) FROM ({NIGHTLY_DRIVER_RECOVERY}) WHERE action <> 'none') AS drivers_reset,
           (SELECT count(*) FROM freight_orders WHERE status = 'Pending' AND order_date < TIMESTAMP '2025-09-28')
               AS stale_orders
    FROM ({NIGHTLY_AUTO_BILLING})
"""

END_OF_DAY_RUN = f"""
    WITH done AS (FROM audit_log WHERE action = 'EOD_COMPLETE' AND new_values = 'RunDate=2025-09-30')
    SELECT DATE '2025-09-30' AS run_date, 'completed' AS outcome, *
    FROM ({NIGHTLY_FIGURES}) WHERE NOT EXISTS (FROM done)
    UNION ALL
    SELECT DATE '2025-09-30', 'already_done', 0, 0, 0, 0, 0 WHERE EXISTS (FROM done)
"""

END_OF_DAY_RESTART = f"""
    WITH steps AS (
        SELECT unnest(['auto_bill', 'mark_overdue', 'reset_drivers', 'count_stale']) AS step,
               unnest([1, 1, 2, 2]) AS runs_in,
               unnest([orders_billed, invoices_overdue, drivers_reset, stale_orders]) AS found,
               orders_billed + (SELECT count(*) FROM invoices) AS invoices_stored
        FROM ({NIGHTLY_FIGURES})
    )
    SELECT attempt, step, CASE attempt WHEN runs_in THEN 'ran' ELSE 'skipped' END AS outcome,
           CASE attempt WHEN runs_in THEN found ELSE 0 END AS rows_affected, invoices_stored
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM steps)
    WHERE attempt >= runs_in
"""

STALE_ORDER_NOTICES = """
    SELECT order_id, DATE '2025-09-30' AS notice_date, customer_id, company_name,
           date_diff('hour', order_date, TIMESTAMP '2025-09-30 23:30:00') AS hours_pending
    FROM freight_orders JOIN freight_customers USING (customer_id)
    WHERE status = 'Pending' AND hours_pending > 48
"""

NIGHTLY_OPS_SUMMARY = """
    SELECT section, metric, row_count, amount::DECIMAL(19, 4) AS amount
    FROM (
        SELECT 'billing', 'invoiced_today', count(*), coalesce(sum(total_amount), 0)
        FROM invoices WHERE invoice_date::DATE = DATE '2025-09-30' AND status <> 'Void'
        UNION ALL
        SELECT 'billing', 'paid_today', count(*), coalesce(sum(amount), 0)
        FROM payments WHERE payment_date::DATE = DATE '2025-09-30'
        UNION ALL
        SELECT 'billing', 'past_due', count(*), coalesce(sum(total_amount - paid_amount), 0)
        FROM invoices
        WHERE status NOT IN ('Paid', 'Void') AND due_date < TIMESTAMP '2025-09-30' AND paid_amount < total_amount
        UNION ALL
        SELECT 'orders', 'pending', count(*), coalesce(sum(total_cost), 0) FROM freight_orders WHERE status = 'Pending'
        UNION ALL
        SELECT 'orders', 'stale', count(*), coalesce(sum(total_cost), 0)
        FROM freight_orders WHERE status = 'Pending' AND order_date < TIMESTAMP '2025-09-28'
        UNION ALL
        SELECT 'drivers', status, count(*), NULL FROM drivers GROUP BY status
    ) figures(section, metric, row_count, amount)
"""

ARCHIVE_OLD_ORDERS = """
    SELECT order_id, customer_id, order_date, required_date, shipped_date, status,
           pickup_address, pickup_city, pickup_state, pickup_zip,
           delivery_address, delivery_city, delivery_state, delivery_zip,
           total_weight, total_cost, discount_pct, special_instructions, priority,
           TIMESTAMP '2025-09-30 23:30:00' AS archived_date
    FROM freight_orders
    WHERE status IN ('Delivered', 'Cancelled') AND order_date < archived_date - INTERVAL 365 DAY
"""

INTEGRITY_CLEANUP = """
    SELECT 'terminated_driver' AS repair, driver_id AS record_id, status AS old_status, 'Terminated' AS new_status
    FROM drivers WHERE terminated_date IS NOT NULL AND status <> 'Terminated'
    UNION ALL
    SELECT 'orphan_item', item_id, NULL, NULL
    FROM order_items WHERE order_id NOT IN (SELECT order_id FROM freight_orders)
    UNION ALL
    SELECT 'idle_vehicle', vehicle_id, status, 'Available'
    FROM vehicles
    WHERE status = 'InUse'
      AND vehicle_id NOT IN (SELECT vehicle_id FROM shipments WHERE status IN ('Assigned', 'PickedUp', 'InTransit'))
"""
