"""DuckDB reference SQL that produces the expected results for the order query tests."""

from haulbook.plans.billing.sql import INVOICE_AMOUNTS, OPEN_BALANCES
from haulbook.plans.pricing.sql import PRICED
from haulbook.plans.sql import DEDUPLICATED_REQUESTS

ORDER_INTAKE = f"""
    WITH to_price AS (
        SELECT request_id, customer_id, turn, requested_at AS priced_at, order_args.*, customer_type, 0 AS discount_pct,
               (coalesce(order_args.total_weight, 0) * 0.5
                   + coalesce(order_args.estimated_miles, 50) * 0.75)::DECIMAL(19, 4) AS estimate,
               CASE WHEN is_active IS NOT TRUE THEN 'customer_unavailable'
                    WHEN current_balance + estimate > credit_limit AND customer_type NOT IN ('C', 'G')
                    THEN 'credit_exceeded' ELSE 'created' END AS outcome
        FROM ({DEDUPLICATED_REQUESTS}) LEFT JOIN freight_customers USING (customer_id)
        WHERE kind = 'create_order'
    )
    SELECT request_id, customer_id, outcome, estimate,
           CASE WHEN outcome = 'created' THEN (SELECT coalesce(max(order_id), 0) FROM freight_orders)
               + row_number() OVER (PARTITION BY outcome ORDER BY turn) END AS order_id,
           CASE WHEN outcome = 'created' THEN price END AS total_cost
    FROM ({PRICED})
"""

# Each status request with the order's status before and after it, computed recursively one request at a time.
VALIDATED_TRANSITIONS = f"""
    WITH RECURSIVE sent AS (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY turn) AS step
        FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'order_status'
    ), walked AS (
        SELECT order_id, 0::BIGINT AS step, status AS status_before, status AS status_after FROM freight_orders
        UNION ALL
        SELECT w.order_id, s.step, w.status_after,
               CASE WHEN w.status_after || '>' || s.new_status IN (
                   'Pending>Assigned', 'Pending>Cancelled', 'Pending>OnHold',
                   'Assigned>PickedUp', 'Assigned>Cancelled', 'Assigned>OnHold',
                   'PickedUp>InTransit', 'PickedUp>Failed', 'InTransit>Delivered', 'InTransit>Failed',
                   'Failed>Pending', 'Failed>Cancelled', 'OnHold>Pending', 'OnHold>Cancelled'
               ) THEN s.new_status ELSE w.status_after END
        FROM walked w JOIN sent s ON s.order_id = w.order_id AND s.step = w.step + 1
    )
    SELECT request_id, order_id, new_status,
           CASE WHEN status_before IS NULL THEN 'order_not_found'
                WHEN status_before <> status_after THEN 'accepted' ELSE 'not_allowed' END AS outcome,
           status_before, status_after, requested_at, requested_by, notes, turn
    FROM sent LEFT JOIN walked USING (order_id, step)
"""

ACCEPTED_TRANSITIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY turn) AS order_seq
    FROM ({VALIDATED_TRANSITIONS}) WHERE outcome = 'accepted'
"""

ORDER_STATUS_TRANSITIONS = f"""
    SELECT request_id, order_id, new_status, outcome, status_before, status_after FROM ({VALIDATED_TRANSITIONS})
"""

ORDER_TRANSITION_MERGE = f"""
    WITH changed AS (
        SELECT order_id, arg_max(new_status, turn) AS new_status, max(requested_at) AS changed_at, count(*) AS changes,
               arg_max(coalesce(requested_by, 'system'), turn) AS changed_by,
               string_agg(' | ' || strftime(requested_at, '%Y-%m-%d %H:%M:%S') || ': ' || notes, '' ORDER BY turn)
                   AS added
        FROM ({ACCEPTED_TRANSITIONS}) GROUP BY order_id
    )
    SELECT order_id, coalesce(new_status, status) AS status,
           CASE new_status WHEN 'Delivered' THEN changed_at WHEN 'Cancelled' THEN NULL ELSE shipped_date END
               AS shipped_date,
           coalesce(coalesce(special_instructions, '') || added, special_instructions) AS special_instructions,
           coalesce(changed_at, last_modified_date) AS last_modified_date,
           coalesce(changed_by, last_modified_by) AS last_modified_by, coalesce(changes, 0) AS changes
    FROM freight_orders LEFT JOIN changed USING (order_id)
"""

ORDER_TRANSITION_SHIPMENTS = f"""
    WITH RECURSIVE accepted AS MATERIALIZED ({ACCEPTED_TRANSITIONS}), followed AS (
        SELECT shipment_id, order_id, status, actual_pickup_time, start_time, actual_delivery_time, end_time,
               failure_reason, 0::BIGINT AS seen
        FROM shipments
        UNION ALL
        SELECT shipment_id, order_id, coalesce(taken, status),
               CASE WHEN taken = 'PickedUp' THEN requested_at ELSE actual_pickup_time END,
               CASE WHEN taken = 'InTransit' THEN coalesce(start_time, requested_at) ELSE start_time END,
               CASE WHEN taken = 'Delivered' THEN requested_at ELSE actual_delivery_time END,
               CASE WHEN taken IN ('Delivered', 'Failed') THEN requested_at ELSE end_time END,
               CASE WHEN taken = 'Failed' THEN notes ELSE failure_reason END, seen + 1
        FROM (
            SELECT f.*, a.requested_at, a.notes,
                   CASE WHEN f.status || '>' || a.new_status IN (
                       'Assigned>PickedUp', 'PickedUp>InTransit', 'PickedUp>Delivered', 'InTransit>Delivered',
                       'PickedUp>Failed', 'InTransit>Failed', 'Assigned>Cancelled', 'PickedUp>Cancelled'
                   ) THEN a.new_status END AS taken
            FROM followed f JOIN accepted a ON a.order_id = f.order_id AND a.order_seq = f.seen + 1
        )
    )
    SELECT * EXCLUDE (seen) FROM followed QUALIFY seen = max(seen) OVER (PARTITION BY shipment_id)
"""

ORDER_CANCELLATION = f"""
    WITH judged AS (
        SELECT request_id, order_id, CASE
            WHEN status IS NULL THEN 'order_not_found'
            WHEN status IN ('Pending', 'Assigned', 'Failed', 'OnHold')
                AND row_number() OVER (PARTITION BY order_id ORDER BY turn) = 1 THEN 'cancelled'
            ELSE 'not_allowed' END AS outcome
        FROM ({DEDUPLICATED_REQUESTS}) LEFT JOIN freight_orders USING (order_id)
        WHERE kind = 'cancel_order'
    )
    SELECT request_id, j.order_id, outcome, count(*) FILTER (status IN ('Assigned', 'PickedUp')) AS shipments_cancelled,
           count(DISTINCT driver_id) AS drivers_released, count(DISTINCT vehicle_id) AS vehicles_released
    FROM judged j LEFT JOIN shipments s ON s.order_id = j.order_id AND outcome = 'cancelled'
    GROUP BY ALL
"""

ORDER_CREATION_OUTBOX = f"""
    SELECT request_id, o.order_id, 1::BIGINT AS order_seq, 'OrderCreated' AS event_type,
           printf('{{"orderId":%d,"customerId":%d,"previousStatus":null,"newStatus":"Pending","timestamp":"%s"}}',
                  o.order_id, o.customer_id, strftime(requested_at, '%Y-%m-%dT%H:%M:%SZ')) AS payload
    FROM ({ORDER_INTAKE}) o JOIN ({DEDUPLICATED_REQUESTS}) USING (request_id)
    WHERE outcome = 'created'
"""

ORDER_EVENT_OUTBOX = f"""
    SELECT request_id, order_id, order_seq,
           CASE new_status WHEN 'Cancelled' THEN 'OrderCancelled' ELSE 'OrderStatusChanged' END AS event_type,
           printf('{{"orderId":%d,"customerId":%d,"previousStatus":"%s","newStatus":"%s","timestamp":"%s"}}',
                  order_id, customer_id, status_before, new_status, strftime(requested_at, '%Y-%m-%dT%H:%M:%SZ'))
               AS payload
    FROM ({ACCEPTED_TRANSITIONS}) JOIN freight_orders USING (order_id)
"""

DELIVERY_TO_BALANCE_CHAIN = f"""
    WITH to_price AS (
        SELECT o.*, customer_type, requested_at AS priced_at, order_id NOT IN (SELECT order_id FROM invoices) AS is_new
        FROM ({ACCEPTED_TRANSITIONS}) JOIN freight_orders o USING (order_id) JOIN freight_customers USING (customer_id)
        WHERE new_status = 'Delivered'
    ), delivered AS (
        SELECT customer_id, count(*) AS deliveries, count(*) FILTER (is_new) AS invoices_created,
               coalesce(sum(total_amount) FILTER (is_new), 0)::DECIMAL(19, 4) AS amount_invoiced
        FROM (SELECT customer_id, is_new, {INVOICE_AMOUNTS} FROM ({PRICED}))
        GROUP BY customer_id
    )
    SELECT delivered.*, (amount_invoiced + coalesce(b.open_balance, 0))::DECIMAL(19, 4) AS open_balance
    FROM delivered LEFT JOIN ({OPEN_BALANCES}) b USING (customer_id)
"""

CUSTOMER_ORDER_HISTORY = """
    WITH newest AS (
        SELECT order_id, first_name || ' ' || last_name AS driver_name, s.status AS shipment_status
        FROM shipments s JOIN drivers USING (driver_id)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipment_id DESC) = 1
    )
    SELECT order_id, customer_id, order_date, status, total_weight, total_cost, is_billed,
           (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS item_count,
           delivery_city, delivery_state, driver_name, shipment_status
    FROM freight_orders o LEFT JOIN newest USING (order_id)
    WHERE order_date >= TIMESTAMP '2025-09-30 23:30:00' - INTERVAL 365 DAY AND status <> 'Cancelled'
"""

CUSTOMER_ORDER_PAGES = """
    WITH newest AS (
        SELECT order_id, invoice_id, status AS invoice_status FROM invoices
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY invoice_id DESC) = 1
    )
    SELECT order_id, customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id) AS row_num,
           (row_num + 49) // 50 AS page_num, count(*) OVER (PARTITION BY customer_id) AS total_rows,
           order_date, status, total_cost, delivery_city, invoice_id, invoice_status
    FROM freight_orders LEFT JOIN newest USING (order_id)
"""

ORDER_DETAIL = """
    WITH i AS (
        SELECT order_id, list(struct_pack(item_id, description, quantity, weight_lbs, is_fragile, unit_cost)
                              ORDER BY item_id) AS listed
        FROM order_items GROUP BY order_id
    ), s AS (
        SELECT order_id, list(struct_pack(
                   shipment_id, status := shipments.status, assigned_date,
                   driver_name := first_name || ' ' || last_name, driver_phone := cell_phone,
                   license_plate, vehicle_desc := make || ' ' || model) ORDER BY shipment_id DESC) AS listed
        FROM shipments JOIN drivers USING (driver_id) JOIN vehicles USING (vehicle_id) GROUP BY order_id
    )
    SELECT order_id, customer_id, order_date, required_date, status, priority, total_weight, total_cost,
           company_name, contact_name, phone AS customer_phone, customer_type,
           coalesce(i.listed, []) AS item_list, coalesce(s.listed, []) AS shipment_list
    FROM freight_orders JOIN freight_customers USING (customer_id)
    LEFT JOIN i USING (order_id) LEFT JOIN s USING (order_id)
"""

ORDER_SEARCH = """
    SELECT row_number() OVER (ORDER BY order_date DESC, order_id, shipment_id) AS position, order_id, shipment_id,
           customer_id, company_name, order_date, required_date, o.status, total_weight, total_cost, is_billed,
           priority, delivery_city, delivery_state, first_name || ' ' || last_name AS driver_name
    FROM freight_orders o JOIN freight_customers USING (customer_id)
    LEFT JOIN shipments USING (order_id) LEFT JOIN drivers USING (driver_id)
    WHERE o.status = 'Delivered' AND order_date BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-09-30'
    QUALIFY position <= 500
"""

PENDING_ORDER_QUEUE = """
    SELECT order_id,
           row_number() OVER (ORDER BY priority <> 'U', priority <> 'H', order_date, order_id) AS position,
           order_date, company_name, phone AS customer_phone, pickup_city, pickup_state, delivery_city, delivery_state,
           total_weight, priority, total_cost,
           date_diff('hour', order_date, TIMESTAMP '2025-09-30 23:30:00') AS hours_pending,
           (hours_pending > 48)::INT AS is_overdue
    FROM freight_orders JOIN freight_customers USING (customer_id)
    WHERE status = 'Pending'
"""
