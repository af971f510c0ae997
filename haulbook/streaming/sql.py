"""Reference DuckDB SQL that the tests use to validate the streaming query results."""

from haulbook.plans.billing.sql import INVOICE_AMOUNTS
from haulbook.plans.pricing.sql import CURRENT_PRICES
from haulbook.plans.sql import (
    DEDUPLICATED_REQUESTS,
    CASCADING_EVENTS,
    PARSED_EVENTS,
    VALID_EVENTS,
)

STREAM_DEAD_LETTERS = f"SELECT event_id, event_type, reason, payload FROM ({PARSED_EVENTS}) WHERE reason IS NOT NULL"

STREAM_EVENT_INGEST = f"""
    SELECT event_id, event_type, event_time, published_at, customer_id, order_id, shipment_id, driver_id,
           json_extract_string(body, '$.previousStatus') AS previous_status, new_status,
           json_extract_string(body, '$.podPath') AS pod_path,
           CASE WHEN json_type(body, '$.actualMiles') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(body, '$.actualMiles') AS INT) END AS actual_miles,
           json_extract_string(body, '$.failureReason') AS failure_reason,
           CASE WHEN json_type(body, '$.orderRequeued') = 'BOOLEAN'
                THEN json_extract_string(body, '$.orderRequeued') = 'true' END AS order_requeued
    FROM ({VALID_EVENTS})
"""

STREAM_INVOICE_ON_DELIVERY = f"""
    WITH delivered AS (
        SELECT order_id, min(event_time) AS invoice_date
        FROM ({VALID_EVENTS}) WHERE event_type = 'OrderStatusChanged' AND new_status = 'Delivered' GROUP BY order_id
    )
    SELECT order_id,
           (SELECT coalesce(max(invoice_id), 0) FROM invoices)
               + row_number() OVER (ORDER BY invoice_date, order_id) AS invoice_id,
           'order:' || order_id AS idempotency_key, customer_id, invoice_date, {INVOICE_AMOUNTS}, 'Draft' AS status
    FROM delivered JOIN ({CURRENT_PRICES}) USING (order_id)
    WHERE order_id NOT IN (SELECT order_id FROM invoices)
"""

STREAM_BALANCE_PROJECTION = """
    WITH moves AS (
        SELECT customer_id, sub_total + tax_amount AS charge, discount_amount, 0 AS amount, invoice_date AS moved_at
        FROM invoices WHERE status <> 'Void'
        UNION ALL
        SELECT customer_id, 0, 0, amount, payment_date
        FROM payments JOIN invoices USING (invoice_id) WHERE status <> 'Void'
    )
    SELECT customer_id, sum(charge)::DECIMAL(19, 4) AS charged, sum(discount_amount)::DECIMAL(19, 4) AS discounts,
           sum(amount)::DECIMAL(19, 4) AS paid, (charged - discounts - paid)::DECIMAL(19, 4) AS balance,
           count(*) AS movements, max(moved_at) AS last_movement_at
    FROM moves GROUP BY customer_id
"""

STREAM_ORDER_STATUS_FROM_SHIPMENTS = f"""
    WITH winners AS (
        FROM ({CASCADING_EVENTS})
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1
    )
    SELECT order_id, coalesce(new_status, status) AS status, event_time AS status_at, shipment_id, event_id
    FROM freight_orders LEFT JOIN winners USING (order_id)
"""

STREAM_ORDER_STATUS_MACHINE = f"""
    WITH RECURSIVE changes AS MATERIALIZED (
        SELECT order_id, event_id, new_status,
               row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS step
        FROM ({VALID_EVENTS}) WHERE event_type IN ('OrderStatusChanged', 'OrderCancelled')
    ), walked AS (
        SELECT DISTINCT order_id, 0::BIGINT AS step, NULL::BIGINT AS event_id, NULL::BOOLEAN AS was_allowed,
               'Pending' AS status
        FROM changes
        UNION ALL
        SELECT w.order_id, c.step, c.event_id,
               new_status = 'OnHold' OR status || '>' || new_status IN (
                   'Pending>Assigned', 'Pending>Cancelled', 'Assigned>PickedUp', 'PickedUp>InTransit',
                   'InTransit>Delivered', 'InTransit>Failed') AS allowed,
               CASE WHEN allowed THEN new_status ELSE status END
        FROM walked w JOIN changes c ON c.order_id = w.order_id AND c.step = w.step + 1
    )
    SELECT order_id, arg_max(status, step) AS status, count(*) FILTER (was_allowed) AS accepted,
           count(*) FILTER (NOT was_allowed) AS rejected,
           arg_min(event_id, step) FILTER (NOT was_allowed) AS first_rejected_event_id
    FROM walked GROUP BY order_id
"""

STREAM_DRIVER_POSITIONS = f"""
    WITH positions AS (
        SELECT driver_id, last_known_lat, last_known_lng, last_location_update, NULL AS request_id FROM drivers
        UNION ALL
        SELECT driver_id, gps.lat, gps.lng, requested_at, request_id
        FROM ({DEDUPLICATED_REQUESTS}) JOIN drivers USING (driver_id)
        WHERE kind = 'driver_location' AND gps.lat IS NOT NULL AND gps.lng IS NOT NULL
    )
    SELECT * EXCLUDE (request_id), count(request_id) OVER (PARTITION BY driver_id) AS fixes
    FROM positions
    QUALIFY row_number() OVER (
        PARTITION BY driver_id ORDER BY last_location_update DESC NULLS LAST, request_id DESC NULLS LAST) = 1
"""

STREAM_DAILY_SHIPMENTS = f"""
    SELECT event_time::DATE AS event_day, count(*) FILTER (timely) AS events,
           count(*) FILTER (timely AND new_status = 'Assigned') AS assigned,
           count(*) FILTER (timely AND new_status = 'Delivered') AS delivered,
           count(*) FILTER (timely AND new_status = 'Failed') AS failed,
           count(*) FILTER (timely AND new_status = 'Cancelled') AS cancelled,
           count(*) FILTER (NOT timely) AS late_events
    FROM (SELECT *, published_at <= event_time + INTERVAL 24 HOUR AS timely FROM ({VALID_EVENTS}))
    WHERE event_type = 'ShipmentStatusChanged'
    GROUP BY event_day
"""

STREAM_FRESHNESS_MONITOR = f"""
    SELECT time_bucket(INTERVAL 30 SECOND, published_at) AS window_start, count(*) AS events,
           max(event_time) AS newest_event_time,
           max((epoch_us(published_at) - epoch_us(event_time)) // 1000) AS max_lag_ms,
           max_lag_ms > 60000 AS alert
    FROM ({VALID_EVENTS}) WHERE has_status GROUP BY window_start
"""

STREAM_STATUS_PROPAGATION_LAG = f"""
    WITH echoes AS (FROM ({VALID_EVENTS}) WHERE event_type IN ('OrderStatusChanged', 'OrderCancelled'))
    SELECT s.event_id, s.order_id, s.shipment_id, s.new_status, e.event_id AS order_event_id,
           (epoch_us(e.event_time) - epoch_us(s.event_time)) // 1000 AS lag_ms,
           coalesce(lag_ms < 2000, false) AS within_target
    FROM ({CASCADING_EVENTS}) s
    LEFT JOIN echoes e ON e.order_id = s.order_id AND e.new_status = s.new_status
        AND e.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e.event_time, e.event_id) = 1
"""

STREAM_HOURLY_TRAFFIC = f"""
    SELECT date_trunc('hour', published_at) AS hour_start,
           CASE WHEN event_type IN ('OrderCreated', 'OrderStatusChanged', 'OrderCancelled', 'ShipmentStatusChanged',
                                    'ShipmentCompleted', 'ShipmentFailed') THEN event_type ELSE 'Other' END
               AS event_type,
           count(*) AS events, count(reason) AS unusable
    FROM ({PARSED_EVENTS}) GROUP BY ALL
"""
