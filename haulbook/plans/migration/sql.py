"""DuckDB reference SQL that the tests use to verify the migration query results."""

from haulbook.plans.billing.sql import OPEN_BALANCES
from haulbook.plans.sql import CASCADING_EVENTS, VALID_EVENTS

SNAPSHOT_LOAD = """
    WITH checked(table_name, coded, linked) AS (
        SELECT 'freight_customers', customer_type IN ('R', 'P', 'C', 'G'), true FROM freight_customers
        UNION ALL
        SELECT 'freight_orders',
               status IN ('Pending', 'Assigned', 'PickedUp', 'InTransit', 'Delivered', 'Failed', 'Cancelled', 'OnHold')
                   AND priority IN ('N', 'H', 'U'),
               customer_id IN (SELECT customer_id FROM freight_customers)
        FROM freight_orders
        UNION ALL
        SELECT 'order_items', true, order_id IN (SELECT order_id FROM freight_orders) FROM order_items
        UNION ALL
        SELECT 'drivers', status IN ('Available', 'OnRoute', 'OffDuty', 'Terminated', 'LOA'), true FROM drivers
        UNION ALL
        SELECT 'vehicles', status IN ('Available', 'InUse', 'Maintenance', 'Retired'), true FROM vehicles
        UNION ALL
        SELECT 'shipments', status IN ('Assigned', 'PickedUp', 'InTransit', 'Delivered', 'Failed', 'Cancelled'),
               order_id IN (SELECT order_id FROM freight_orders) AND driver_id IN (SELECT driver_id FROM drivers)
                   AND vehicle_id IN (SELECT vehicle_id FROM vehicles)
        FROM shipments
        UNION ALL
        SELECT 'invoices', status IN ('Draft', 'Sent', 'Paid', 'PartialPaid', 'Overdue', 'Void'),
               customer_id IN (SELECT customer_id FROM freight_customers)
                   AND order_id IN (SELECT order_id FROM freight_orders)
        FROM invoices
        UNION ALL
        SELECT 'payments', true, invoice_id IN (SELECT invoice_id FROM invoices) FROM payments
    ), loaded AS (
        SELECT unnest(['freight_customers', 'freight_orders', 'order_items', 'drivers', 'vehicles', 'shipments',
                       'invoices', 'payments']) AS table_name
    )
    SELECT table_name, count(coded) AS rows_read, count(*) FILTER (NOT coded) AS bad_code,
           count(*) FILTER (coded AND NOT linked) AS bad_reference, count(*) FILTER (coded AND linked) AS rows_loaded
    FROM loaded LEFT JOIN checked USING (table_name) GROUP BY table_name
"""

ORDER_EXPORT_IMPORT = "SELECT * FROM freight_orders"

TYPE_NAME = """
    CASE customer_type
        WHEN 'R' THEN 'Regular' WHEN 'P' THEN 'Premium' WHEN 'C' THEN 'Contract' WHEN 'G' THEN 'Government'
    END
"""

MIGRATE_CUSTOMERS = f"""
    SELECT * EXCLUDE (current_balance) REPLACE ({TYPE_NAME} AS customer_type)
    FROM freight_customers WHERE customer_type IN ('R', 'P', 'C', 'G')
"""

MIGRATE_ORDERS = """
    SELECT order_id, customer_id, order_date, status, total_cost,
           count(item_id) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS item_quantity
    FROM freight_orders LEFT JOIN order_items USING (order_id)
    WHERE status IN ('Pending', 'Assigned', 'PickedUp', 'InTransit', 'OnHold')
    GROUP BY ALL
"""

MIGRATE_BILLING = """
    WITH movements AS (
        SELECT customer_id, status, total_amount AS charge, NULL AS receipt FROM invoices
        UNION ALL
        SELECT customer_id, status, NULL, amount FROM payments JOIN invoices USING (invoice_id)
    )
    SELECT customer_id, count(charge) AS invoice_count, sum(charge)::DECIMAL(19, 4) AS invoiced,
           count(receipt) AS payment_count, coalesce(sum(receipt), 0)::DECIMAL(19, 4) AS paid,
           coalesce(sum(coalesce(charge, -receipt)) FILTER (status <> 'Void'), 0)::DECIMAL(19, 4) AS balance
    FROM movements GROUP BY customer_id
"""

MIGRATE_DISPATCH = """
    WITH d AS (
        SELECT 'driver' AS entity, driver_id AS record_id, status, CASE
            WHEN status NOT IN ('Available', 'OnRoute', 'OffDuty', 'Terminated', 'LOA') THEN 'bad_status'
            WHEN license_expiry_date IS NULL THEN 'no_license_expiry' ELSE 'migrated' END AS outcome
        FROM drivers
    ), v AS (
        SELECT 'vehicle', vehicle_id AS record_id, status, CASE
            WHEN status IN ('Available', 'InUse', 'Maintenance', 'Retired') THEN 'migrated'
            ELSE 'bad_status' END AS outcome
        FROM vehicles
    )
    FROM d UNION ALL FROM v UNION ALL
    SELECT 'shipment', shipment_id, status, CASE
        WHEN status NOT IN ('Assigned', 'PickedUp', 'InTransit') THEN 'bad_status'
        WHEN driver_id IN (SELECT record_id FROM d WHERE outcome = 'migrated')
            AND vehicle_id IN (SELECT record_id FROM v WHERE outcome = 'migrated') THEN 'migrated'
        ELSE 'missing_parent' END
    FROM shipments WHERE status NOT IN ('Delivered', 'Failed', 'Cancelled')
"""

BALANCE_RECONCILE = f"""
    SELECT customer_id, balance AS ledger_balance, open_balance, (balance - open_balance)::DECIMAL(19, 4) AS difference,
           abs(difference) > 0.01 AS beyond_tolerance
    FROM ({MIGRATE_BILLING}) JOIN ({OPEN_BALANCES}) USING (customer_id)
    WHERE balance <> open_balance
"""

STATUS_PARALLEL_RUN = f"""
    SELECT event_time::DATE AS event_day, new_status, count(*) AS updates,
           count(*) FILTER (NOT confirmed) AS divergences
    FROM (
        SELECT *, EXISTS (
            FROM audit_log a
            WHERE table_name = 'Orders' AND action = 'UPDATE' AND record_id = e.order_id
              AND starts_with(new_values, 'Status=' || e.new_status || ';')
              AND changed_date BETWEEN e.event_time - INTERVAL 2 SECOND AND e.event_time + INTERVAL 2 SECOND
        ) AS confirmed
        FROM ({CASCADING_EVENTS}) e
    )
    GROUP BY ALL
"""

REPORT_PARITY_CHECK = f"""
    WITH sides AS (
        SELECT true AS is_legacy, assigned_date::DATE AS report_date, status FROM shipments
        UNION ALL
        SELECT false, (min(event_time) FILTER (new_status = 'Assigned'))::DATE,
               last(new_status ORDER BY event_time, event_id)
        FROM ({VALID_EVENTS}) WHERE event_type = 'ShipmentStatusChanged' GROUP BY shipment_id
    ), counted AS (
        SELECT *, 'total' AS metric FROM sides
        UNION ALL
        SELECT *, lower(status) FROM sides WHERE status IN ('Delivered', 'Failed', 'Cancelled')
        UNION ALL
        SELECT *, 'still_active' FROM sides WHERE status IN ('Assigned', 'PickedUp', 'InTransit')
    )
    SELECT report_date, metric, count(*) FILTER (is_legacy) AS legacy_count,
           count(*) FILTER (NOT is_legacy) AS event_count
    FROM counted WHERE report_date IS NOT NULL
    GROUP BY report_date, metric HAVING legacy_count <> event_count
"""
