"""Reference DuckDB SQL for the report queries, used by the tests to compute expected results."""

from haulbook.plans.billing.sql import OPEN_BALANCES

SHIPMENT_TRACKING = """
    SELECT shipment_id, order_id, order_date, required_date,
           pickup_address || ', ' || pickup_city || ' ' || pickup_state AS pickup_location,
           delivery_address || ', ' || delivery_city || ' ' || delivery_state AS delivery_location,
           total_weight, priority, s.status AS shipment_status, o.status AS order_status, assigned_date,
           actual_pickup_time, actual_delivery_time, first_name || ' ' || left(last_name, 1) || '.' AS driver_initials,
           vehicle_type, driver_notes, failure_reason,
           CASE WHEN s.status = 'Delivered' THEN actual_delivery_time
                WHEN s.status IN ('PickedUp', 'InTransit')
                THEN start_time + to_hours(coalesce(trunc(estimated_miles / 50), 2)::BIGINT) END AS estimated_arrival
    FROM shipments s JOIN freight_orders o USING (order_id)
    JOIN drivers USING (driver_id) JOIN vehicles USING (vehicle_id)
"""

CURRENT_SHIPMENT = """
    SELECT order_id, shipment_id, status, driver_id, vehicle_id
    FROM shipments WHERE status IN ('PickedUp', 'InTransit')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipment_id DESC) = 1
"""

DISPATCH_BOARD = """
    SELECT shipment_id,
           row_number() OVER (ORDER BY is_overdue DESC, priority, required_date NULLS FIRST, shipment_id) AS position,
           * EXCLUDE (shipment_id)
    FROM (
        SELECT shipment_id, order_id, priority, required_date, company_name, c.phone AS customer_phone,
               pickup_address || ', ' || pickup_city AS pickup_location,
               delivery_address || ', ' || delivery_city AS delivery_location,
               total_weight, s.status, actual_pickup_time, first_name || ' ' || last_name AS driver_name,
               cell_phone, home_base, license_plate, vehicle_type,
               date_diff('minute', assigned_date, TIMESTAMP '2025-09-30 23:30:00') AS minutes_elapsed,
               coalesce(required_date < TIMESTAMP '2025-09-30 23:30:00', false)::INT AS is_overdue
        FROM shipments s JOIN freight_orders USING (order_id) JOIN freight_customers c USING (customer_id)
        JOIN drivers USING (driver_id) JOIN vehicles USING (vehicle_id)
        WHERE s.status IN ('Assigned', 'PickedUp', 'InTransit')
    )
"""

DELAYED_SHIPMENTS = """
    SELECT shipment_id, order_id, priority, required_date, company_name, c.phone AS customer_phone,
           first_name || ' ' || last_name AS driver_name, cell_phone,
           pickup_city || ', ' || pickup_state AS pickup_location,
           delivery_city || ', ' || delivery_state AS delivery_location, s.status, assigned_date, actual_pickup_time,
           date_diff('hour', assigned_date, TIMESTAMP '2025-09-30 23:30:00') AS hours_since_assigned,
           date_diff('hour', actual_pickup_time, TIMESTAMP '2025-09-30 23:30:00') AS hours_since_pickup,
           CASE WHEN s.status = 'Assigned' AND hours_since_assigned > 4
                    THEN 'Not picked up (>' || hours_since_assigned || 'h)'
                WHEN s.status = 'PickedUp' AND hours_since_pickup > 8
                    THEN 'Not delivered (>' || hours_since_pickup || 'h)'
                WHEN s.status = 'InTransit' AND required_date < TIMESTAMP '2025-09-30 23:30:00'
                    THEN 'Past required date' END AS delay_reason
    FROM shipments s JOIN freight_orders USING (order_id) JOIN freight_customers c USING (customer_id)
    JOIN drivers USING (driver_id)
    WHERE delay_reason IS NOT NULL
"""

# All shipments with the derived columns that the performance reports aggregate.
SHIPMENT_OUTCOMES = """
    SELECT s.*, o.total_cost, o.status IS NOT NULL AS order_is_known,
           CASE WHEN s.status = 'Delivered' THEN actual_delivery_time <= required_date END AS punctual,
           CASE WHEN s.status = 'Delivered' THEN date_diff('minute', actual_pickup_time, actual_delivery_time) END
               AS delivery_minutes
    FROM shipments s LEFT JOIN freight_orders o USING (order_id)
"""

DAILY_SHIPMENT_SUMMARY = f"""
    SELECT assigned_date::DATE AS report_date, count(*) AS total_shipments,
           count(*) FILTER (status = 'Delivered') AS delivered, count(*) FILTER (status = 'Failed') AS failed,
           count(*) FILTER (status IN ('Assigned', 'PickedUp', 'InTransit')) AS still_active,
           count(*) FILTER (status = 'Cancelled') AS cancelled,
           count(*) FILTER (punctual) AS on_time, count(*) FILTER (NOT punctual) AS late,
           sum(CASE status WHEN 'Delivered' THEN total_cost ELSE 0 END)::DECIMAL(19, 4) AS revenue,
           trunc(avg(delivery_minutes))::BIGINT AS avg_delivery_minutes
    FROM ({SHIPMENT_OUTCOMES}) WHERE order_is_known GROUP BY report_date
"""

DAILY_FAILED_SHIPMENTS = """
    SELECT shipment_id, assigned_date::DATE AS report_date, order_id, company_name,
           first_name || ' ' || last_name AS driver_name, failure_reason,
           delivery_city || ', ' || delivery_state AS destination
    FROM shipments s JOIN freight_orders USING (order_id) JOIN freight_customers USING (customer_id)
    JOIN drivers USING (driver_id)
    WHERE s.status = 'Failed'
"""

OPERATIONS_DASHBOARD = """
    WITH todays AS (
        FROM freight_orders WHERE order_date::DATE = DATE '2025-09-30'
    ), under_way AS (
        SELECT required_date FROM shipments s JOIN freight_orders USING (order_id)
        WHERE s.status IN ('Assigned', 'PickedUp', 'InTransit')
    ), pending AS (
        SELECT date_diff('hour', order_date, TIMESTAMP '2025-09-30 23:30:00') AS waited
        FROM freight_orders WHERE status = 'Pending'
    )
    SELECT (SELECT count(*) FROM todays) AS orders_today,
           (SELECT coalesce(sum(total_cost), 0) FROM todays)::DECIMAL(19, 4) AS revenue_today,
           (SELECT count(*) FROM under_way) AS active_shipments,
           (SELECT count(*) FROM under_way WHERE required_date < TIMESTAMP '2025-09-30 23:30:00') AS overdue_shipments,
           (SELECT count(*) FROM pending) AS pending_orders,
           (SELECT count(*) FROM pending WHERE waited > 48) AS stale_orders,
           (SELECT count(*) FROM drivers WHERE status = 'Available' AND terminated_date IS NULL) AS available_drivers,
           (SELECT count(*) FROM vehicles WHERE status = 'Available') AS available_vehicles
"""

AVAILABLE_DRIVERS = """
    SELECT driver_id, first_name || ' ' || last_name AS driver_name, phone, cell_phone, home_base, hourly_rate,
           total_miles_driven, license_expiry_date,
           coalesce(license_expiry_date < TIMESTAMP '2025-10-30 23:30:00', false)::INT AS license_expiring_soon,
           (SELECT count(*) FROM vehicles WHERE status = 'Available') AS available_vehicles,
           (SELECT count(*) FROM shipments s
            WHERE s.driver_id = d.driver_id AND s.status = 'Delivered'
              AND actual_delivery_time >= TIMESTAMP '2025-09-23 23:30:00') AS deliveries_this_week
    FROM drivers d WHERE status = 'Available' AND terminated_date IS NULL
"""

DRIVER_SCHEDULE = """
    WITH calendars AS (
        SELECT driver_id, DATE '2025-09-01' + unnest(range(30))::INT AS schedule_date FROM drivers
    )
    SELECT c.driver_id, schedule_date, dayname(schedule_date) AS day_name,
           CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 'Weekend'
                WHEN bool_or(status <> 'Cancelled') THEN 'Scheduled' ELSE 'Available' END AS day_status,
           count(*) FILTER (status <> 'Cancelled') AS order_count,
           string_agg(shipment_id::VARCHAR, ', ' ORDER BY shipment_id) AS shipment_ids
    FROM calendars c LEFT JOIN shipments s ON s.driver_id = c.driver_id AND assigned_date::DATE = schedule_date
    GROUP BY c.driver_id, schedule_date
"""

DRIVER_PERFORMANCE = f"""
    SELECT d.driver_id, first_name || ' ' || last_name AS driver_name, home_base, d.status,
           count(shipment_id) AS total_assigned, count(*) FILTER (s.status = 'Delivered') AS delivered,
           count(*) FILTER (s.status = 'Failed') AS failed,
           100 * delivered / nullif(total_assigned, 0) AS delivery_rate,
           trunc(avg(delivery_minutes))::BIGINT AS avg_delivery_minutes,
           coalesce(sum(miles_logged), 0)::BIGINT AS total_miles,
           100 * count(*) FILTER (punctual) / nullif(delivered, 0) AS on_time_rate
    FROM drivers d
    LEFT JOIN ({SHIPMENT_OUTCOMES}) s ON s.driver_id = d.driver_id
        AND assigned_date BETWEEN TIMESTAMP '2025-08-30 23:30:00' AND TIMESTAMP '2025-09-30 23:30:00'
    WHERE d.status <> 'Terminated'
    GROUP BY d.driver_id, driver_name, home_base, d.status
"""

DRIVER_SCORECARD = f"""
    WITH outcomes AS (
        SELECT *, date_trunc('month', assigned_date)::DATE AS score_month FROM ({SHIPMENT_OUTCOMES})
    ), cards AS (
        SELECT driver_id, unnest((SELECT list(DISTINCT score_month) FROM outcomes)) AS score_month,
               first_name || ' ' || last_name AS driver_name, home_base
        FROM drivers WHERE status <> 'Terminated'
    ), counted AS (
        SELECT cards.*, count(shipment_id) AS total_runs, count(*) FILTER (status = 'Delivered') AS completed,
               count(*) FILTER (status = 'Failed') AS failed, count(*) FILTER (punctual) AS on_time,
               coalesce(sum(miles_logged), 0)::BIGINT AS total_miles
        FROM cards LEFT JOIN outcomes USING (driver_id, score_month) GROUP BY ALL
    )
    SELECT * EXCLUDE (on_time, total_miles),
           (round(1000 * completed / nullif(total_runs, 0))::BIGINT * 0.1)::DECIMAL(5, 1) AS completion_pct,
           (round(1000 * on_time / nullif(completed, 0))::BIGINT * 0.1)::DECIMAL(5, 1) AS on_time_pct,
           total_miles,
           CASE WHEN completed = 0 THEN NULL WHEN 100 * on_time / completed >= 95 THEN 5
                WHEN 100 * on_time / completed >= 85 THEN 4 WHEN 100 * on_time / completed >= 75 THEN 3
                WHEN 100 * on_time / completed >= 60 THEN 2 ELSE 1 END AS star_rating
    FROM counted
"""

DRIVER_HOURS_COMPLIANCE = """
    WITH trips AS (
        SELECT driver_id, floor(epoch(start_time))::BIGINT AS began, floor(epoch(end_time))::BIGINT AS ended
        FROM shipments WHERE ended > began
    ), legs AS (
        SELECT driver_id, nth_day, greatest(began, nth_day * 86400) AS began,
               least(ended, nth_day * 86400 + 86400) AS ended
        FROM (SELECT *, unnest(generate_series(began // 86400, (ended - 1) // 86400)) AS nth_day FROM trips)
    ), swept AS (
        SELECT *, sum(step) OVER along AS on_the_road, lead(moment) OVER along - moment AS until_next
        FROM (SELECT driver_id, nth_day, unnest([began, ended]) AS moment, unnest([1, -1]) AS step FROM legs)
        WINDOW along AS (PARTITION BY driver_id, nth_day ORDER BY moment)
    )
    SELECT driver_id, DATE '1970-01-01' + nth_day::INT AS work_date, count(*) FILTER (step = 1) AS trips,
           (sum(until_next) FILTER (on_the_road > 0))::BIGINT AS driving_seconds, driving_seconds > 36000 AS over_limit
    FROM swept GROUP BY driver_id, nth_day
"""

INVOICE_DETAIL = """
    WITH histories AS (
        SELECT invoice_id, list(struct_pack(payment_id, payment_date, amount, payment_method, reference_number)
                                ORDER BY payment_date, payment_id) AS listed
        FROM payments GROUP BY invoice_id
    )
    SELECT invoice_id, i.customer_id, order_id, invoice_date, due_date, sub_total, tax_amount, discount_amount,
           total_amount, paid_amount, i.status, company_name, contact_name, address, city, state, zip_code,
           email AS customer_email, pickup_city AS origin_city, delivery_city AS dest_city, total_weight,
           o.status AS order_status, coalesce(listed, []) AS payment_list
    FROM invoices i JOIN freight_customers USING (customer_id) JOIN freight_orders o USING (order_id)
    LEFT JOIN histories USING (invoice_id)
"""

OUTSTANDING_INVOICES = """
    SELECT invoice_id,
           row_number() OVER (ORDER BY due_date::DATE NULLS LAST, paid_amount - total_amount, invoice_id) AS position,
           customer_id, company_name, contact_name, phone, email, order_id, invoice_date, due_date, total_amount,
           paid_amount, (total_amount - paid_amount)::DECIMAL(19, 4) AS balance_due, status,
           (DATE '2025-09-30' - due_date::DATE)::INT AS days_overdue, customer_type, sales_rep_name
    FROM invoices JOIN freight_customers USING (customer_id)
    WHERE status NOT IN ('Paid', 'Void')
"""

RECEIVABLES_AGING = f"""
    SELECT customer_id, count(*) AS open_invoices,
           coalesce(sum(balance_due) FILTER (days_overdue IS NULL OR days_overdue <= 0), 0)::DECIMAL(19, 4) AS not_due,
           coalesce(sum(balance_due) FILTER (days_overdue BETWEEN 1 AND 30), 0)::DECIMAL(19, 4) AS days_1_30,
           coalesce(sum(balance_due) FILTER (days_overdue BETWEEN 31 AND 60), 0)::DECIMAL(19, 4) AS days_31_60,
           coalesce(sum(balance_due) FILTER (days_overdue BETWEEN 61 AND 90), 0)::DECIMAL(19, 4) AS days_61_90,
           coalesce(sum(balance_due) FILTER (days_overdue > 90), 0)::DECIMAL(19, 4) AS days_over_90,
           sum(balance_due)::DECIMAL(19, 4) AS total_due, total_due > credit_limit AS over_limit
    FROM ({OUTSTANDING_INVOICES}) JOIN freight_customers USING (customer_id)
    GROUP BY customer_id, credit_limit
"""

INVOICE_PAYMENT_MISMATCH = """
    SELECT invoice_id, customer_id, status, paid_amount, count(amount) AS payments,
           coalesce(sum(amount), 0)::DECIMAL(19, 4) AS received, (paid_amount - received)::DECIMAL(19, 4) AS difference
    FROM invoices LEFT JOIN payments USING (invoice_id)
    GROUP BY invoice_id, customer_id, status, paid_amount HAVING difference <> 0
"""

ORDER_TO_CASH_CYCLE = """
    WITH billing AS (
        SELECT order_id, min(invoice_date) AS invoiced_at, sum(total_amount) AS billed
        FROM invoices WHERE status <> 'Void' GROUP BY order_id
    ), receipts AS (
        SELECT order_id, payment_date, amount, sum(amount) OVER (PARTITION BY order_id ORDER BY payment_date) AS so_far
        FROM payments JOIN invoices USING (invoice_id) WHERE status <> 'Void'
    ), settled AS (
        SELECT order_id, sum(amount) AS collected, min(payment_date) FILTER (so_far >= billed) AS settled_at
        FROM receipts JOIN billing USING (order_id) GROUP BY order_id
    )
    SELECT order_id, customer_id, order_date,
           (SELECT count(*) FROM shipments s WHERE s.order_id = o.order_id) AS attempts,
           (SELECT min(actual_delivery_time) FROM shipments s WHERE s.order_id = o.order_id AND s.status = 'Delivered')
               AS delivered_at,
           invoiced_at, coalesce(billed, 0)::DECIMAL(19, 4) AS billed,
           coalesce(collected, 0)::DECIMAL(19, 4) AS collected, settled_at,
           (settled_at::DATE - order_date::DATE)::INT AS days_to_cash
    FROM freight_orders o LEFT JOIN billing USING (order_id) LEFT JOIN settled USING (order_id)
"""

REVENUE_REPORT = """
    WITH dated AS (
        SELECT *, unnest(['Month', 'Week', 'Day', 'LegacyDay']) AS grain, unnest([
                   month(invoice_date),
                   strftime(invoice_date, '%U')::INT + (dayname(date_trunc('year', invoice_date)) <> 'Sunday')::INT,
                   dayofyear(invoice_date),
                   day(invoice_date)
               ])::INT AS period
        FROM invoices
        WHERE status <> 'Void'
          AND invoice_date BETWEEN TIMESTAMP '2025-03-30 23:30:00' AND TIMESTAMP '2025-09-30 23:30:00'
    )
    SELECT grain, year(invoice_date)::INT AS invoice_year, period, count(*) AS invoice_count,
           sum(total_amount)::DECIMAL(19, 4) AS total_billed, sum(paid_amount)::DECIMAL(19, 4) AS total_collected,
           sum(total_amount - paid_amount)::DECIMAL(19, 4) AS outstanding,
           count(DISTINCT customer_id) AS unique_customers
    FROM dated GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
    WITH activity AS (
        SELECT customer_id, count(*) AS order_count, count(total_cost) FILTER (status = 'Delivered') AS priced,
               coalesce(sum(total_cost) FILTER (status = 'Delivered'), 0)::DECIMAL(19, 4) AS total_revenue
        FROM freight_orders
        WHERE order_date BETWEEN TIMESTAMP '2025-06-30 23:30:00' AND TIMESTAMP '2025-09-30 23:30:00'
        GROUP BY customer_id
    )
    SELECT customer_id, (row_number() OVER (ORDER BY total_revenue DESC, customer_id))::INT AS position,
           company_name, customer_type, sales_rep_name, order_count, total_revenue,
           total_revenue::DOUBLE / greatest(priced, 1) AS avg_order_value,
           coalesce(open_balance, 0) AS outstanding_balance, credit_limit, current_balance
    FROM activity JOIN freight_customers USING (customer_id) LEFT JOIN ({OPEN_BALANCES}) USING (customer_id)
    WHERE is_active
    QUALIFY position <= 20
"""

UNBILLED_DELIVERIES = """
    SELECT order_id, customer_id, total_cost,
           (DATE '2025-09-30' - coalesce(shipped_date, order_date)::DATE)::INT AS age_days,
           CASE WHEN shipped_date IS NULL THEN 'no_shipped_date' WHEN is_billed THEN 'flagged_billed'
                WHEN shipped_date < TIMESTAMP '2025-09-23' THEN 'outside_window' ELSE 'due_tonight' END AS cause
    FROM freight_orders WHERE status = 'Delivered' AND order_id NOT IN (SELECT order_id FROM invoices)
"""

DISCOUNT_DOUBLE_COUNT = """
    SELECT invoice_id, order_id, i.customer_id, discount_pct, discount_amount AS lost_amount,
           (total_amount + discount_amount)::DECIMAL(19, 4) AS corrected_total,
           (sum(discount_amount) OVER (PARTITION BY i.customer_id))::DECIMAL(19, 4) AS customer_lost
    FROM invoices i JOIN freight_orders USING (order_id)
    WHERE i.status <> 'Void' AND discount_amount > 0 AND discount_pct > 0 AND total_cost = sub_total
"""

ORDER_STATUS_HISTORY = """
    WITH entries AS (
        SELECT log_id, record_id AS order_id, changed_date, split_part(new_values[8:], ';', 1) AS status, old_values,
               lag(status) OVER (PARTITION BY record_id ORDER BY changed_date, log_id) AS status_before
        FROM audit_log
        WHERE table_name = 'Orders' AND action = 'UPDATE' AND record_id IS NOT NULL
          AND new_values LIKE 'Status=%;%' AND status <> ''
    )
    SELECT log_id, order_id, status, changed_date AS entered_at,
           lead(changed_date) OVER (PARTITION BY order_id ORDER BY changed_date, log_id) AS left_at,
           (epoch_us(left_at) - epoch_us(entered_at)) // 1000000 AS seconds_in_status,
           coalesce(NOT starts_with(coalesce(old_values, ''), 'Status=' || status_before || ';'), false) AS gap_before
    FROM entries WHERE status IS DISTINCT FROM status_before
"""

SETTINGS_HISTORY = """
    WITH entries AS (
        SELECT log_id, split_part(new_values, '=', 1) AS setting_key,
               substr(new_values, instr(new_values, '=') + 1) AS setting_value, changed_by, changed_date AS valid_from
        FROM audit_log WHERE table_name = 'SystemSettings' AND new_values LIKE '%=%'
        QUALIFY setting_value IS DISTINCT FROM
            lag(setting_value) OVER (PARTITION BY setting_key ORDER BY changed_date, log_id)
    )
    SELECT *, lead(valid_from) OVER (PARTITION BY setting_key ORDER BY valid_from, log_id) AS valid_to FROM entries
"""

NIGHTLY_RUN_HISTORY = """
    WITH entries AS (
        SELECT TRY_CAST(new_values[9:] AS DATE) AS run_date, action, changed_date
        FROM audit_log WHERE action IN ('EOD_START', 'EOD_COMPLETE') AND new_values LIKE 'RunDate=____-__-__'
    ), nights AS (
        SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM entries
    )
    SELECT run_date, count(*) FILTER (action = 'EOD_START') AS attempts,
           min(changed_date) FILTER (action = 'EOD_START') AS started_at,
           min(changed_date) FILTER (action = 'EOD_COMPLETE') AS completed_at,
           CASE WHEN completed_at IS NOT NULL THEN 'completed' WHEN attempts > 0 THEN 'broke_off'
                ELSE 'never_started' END AS outcome
    FROM nights LEFT JOIN entries USING (run_date) GROUP BY run_date
"""

DATA_QUALITY_CHECKS = """
    SELECT 'duplicate_invoice' AS check_name, order_id AS record_id, count(*) AS findings
    FROM invoices WHERE status <> 'Void' GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'null_cost', order_id, 1 FROM freight_orders WHERE total_cost IS NULL
    UNION ALL
    SELECT 'orphan_item', item_id, 1 FROM order_items WHERE order_id NOT IN (SELECT order_id FROM freight_orders)
    UNION ALL
    SELECT 'government_on_regular_rates', customer_id, count(*)
    FROM freight_customers JOIN freight_orders USING (customer_id) WHERE customer_type = 'G' GROUP BY customer_id
    UNION ALL
    SELECT 'expired_license_delivery', driver_id, count(*)
    FROM shipments s JOIN drivers USING (driver_id)
    WHERE s.status = 'Delivered' AND assigned_date::DATE > license_expiry_date::DATE GROUP BY driver_id
    UNION ALL
    SELECT 'stale_vehicle_driver', vehicle_id, 1
    FROM vehicles LEFT JOIN drivers d ON driver_id = assigned_driver_id
    WHERE assigned_driver_id IS NOT NULL AND coalesce(d.status, 'Terminated') = 'Terminated'
"""
