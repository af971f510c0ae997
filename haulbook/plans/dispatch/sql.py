"""Reference DuckDB SQL that computes the expected results for the dispatch query tests."""

from haulbook.plans.sql import DEDUPLICATED_REQUESTS

ORDER_ASSIGNMENT = f"""
    WITH RECURSIVE sent AS MATERIALIZED (
        SELECT request_id, order_id, driver_id, vehicle_id, row_number() OVER (ORDER BY turn) AS step,
               o.status AS order_status, d.status AS driver_status, v.status AS vehicle_status,
               coalesce(total_weight, 0) > coalesce(max_weight_lbs, 99999) AS too_heavy
        FROM ({DEDUPLICATED_REQUESTS})
        LEFT JOIN freight_orders o USING (order_id)
        LEFT JOIN drivers d USING (driver_id)
        LEFT JOIN vehicles v USING (vehicle_id)
        WHERE kind = 'assign_order'
    ), served AS (
        SELECT 0::BIGINT AS step, '' AS outcome, []::VARCHAR[] AS booked
        UNION ALL
        SELECT step, outcome, CASE WHEN outcome = 'assigned' THEN list_concat(booked, needs) ELSE booked END
        FROM (
            SELECT s.step, p.booked, ['o' || order_id, 'd' || driver_id, 'v' || vehicle_id] AS needs, CASE
                WHEN order_status IS NULL THEN 'order_not_found'
                WHEN order_status <> 'Pending' OR list_contains(p.booked, needs[1]) THEN 'order_not_pending'
                WHEN driver_status IS NULL THEN 'driver_not_found'
                WHEN driver_status <> 'Available' OR list_contains(p.booked, needs[2]) THEN 'driver_unavailable'
                WHEN vehicle_status IS NULL THEN 'vehicle_not_found'
                WHEN vehicle_status <> 'Available' OR list_contains(p.booked, needs[3]) THEN 'vehicle_unavailable'
                ELSE 'assigned' END AS outcome
            FROM served p JOIN sent s ON s.step = p.step + 1
        )
    )
    SELECT request_id, order_id, driver_id, vehicle_id, outcome, outcome = 'assigned' AND too_heavy AS overweight
    FROM sent JOIN served USING (step)
"""

SHIPMENT_INTAKE = f"""
    WITH sent AS (
        SELECT *, coalesce(driver_id IN (SELECT driver_id FROM drivers)
                           AND vehicle_id IN (SELECT vehicle_id FROM vehicles), false) AS has_crew
        FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'create_shipment'
    ), judged AS (
        SELECT *, CASE
            WHEN NOT EXISTS (FROM freight_orders o WHERE o.order_id = r.order_id) THEN 'order_not_found'
            WHEN EXISTS (FROM shipments s WHERE s.order_id = r.order_id AND status NOT IN ('Cancelled', 'Failed'))
                OR EXISTS (FROM sent e WHERE e.order_id = r.order_id AND e.turn < r.turn AND e.has_crew)
                THEN 'shipment_exists'
            WHEN NOT has_crew THEN 'resource_not_found' ELSE 'created' END AS outcome
        FROM sent r
    )
    SELECT request_id, order_id, outcome,
           CASE WHEN outcome = 'created' THEN (SELECT coalesce(max(shipment_id), 0) FROM shipments)
               + row_number() OVER (PARTITION BY outcome ORDER BY turn) END AS shipment_id,
           CASE WHEN outcome = 'created' THEN requested_at END AS assigned_date
    FROM judged
"""

STATUS_REPORTS = f"""
    SELECT request_id, shipment_id, s.order_id, s.driver_id, s.vehicle_id, new_status, notes, r.miles_logged,
           requested_at, turn,
           coalesce(lag(new_status) OVER (PARTITION BY shipment_id ORDER BY turn), s.status) AS previous_status
    FROM ({DEDUPLICATED_REQUESTS}) r JOIN shipments s USING (shipment_id)
    WHERE kind = 'shipment_status' AND new_status IS NOT NULL
"""

SHIPMENT_STATUS_UPDATES = f"""
    WITH RECURSIVE reports AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY turn) AS step FROM ({STATUS_REPORTS})
    ), updated AS (
        SELECT shipment_id, status, driver_notes, miles_logged, actual_pickup_time, start_time, actual_delivery_time,
               end_time, failure_reason, 0::BIGINT AS seen
        FROM shipments
        UNION ALL
        SELECT u.shipment_id, new_status, coalesce(driver_notes || ' | ' || notes, notes, driver_notes),
               coalesce(r.miles_logged, u.miles_logged),
               CASE WHEN new_status = 'PickedUp' THEN requested_at ELSE actual_pickup_time END,
               CASE WHEN new_status = 'InTransit' THEN coalesce(start_time, requested_at) ELSE start_time END,
               CASE WHEN new_status = 'Delivered' THEN requested_at ELSE actual_delivery_time END,
               CASE WHEN new_status IN ('Delivered', 'Failed', 'Cancelled') THEN requested_at ELSE end_time END,
               CASE WHEN new_status = 'Failed' THEN notes ELSE failure_reason END, step
        FROM updated u JOIN reports r ON r.shipment_id = u.shipment_id AND r.step = u.seen + 1
    )
    SELECT * EXCLUDE (seen) FROM updated QUALIFY seen = max(seen) OVER (PARTITION BY shipment_id)
"""

FLEET_MILEAGE_ACCRUAL = f"""
    WITH reports AS ({STATUS_REPORTS}), used AS (
        SELECT 'driver' AS resource, driver_id AS resource_id, total_miles_driven AS miles, status AS old_status,
               new_status, miles_logged
        FROM drivers LEFT JOIN reports USING (driver_id)
        UNION ALL
        SELECT 'vehicle', vehicle_id, current_mileage, status, new_status, miles_logged
        FROM vehicles LEFT JOIN reports USING (vehicle_id)
    )
    SELECT resource, resource_id, coalesce(sum(miles_logged) FILTER (miles_logged > 0), 0)::BIGINT AS miles_added,
           miles + miles_added AS total_miles,
           CASE WHEN bool_or(new_status IN ('Delivered', 'Failed', 'Cancelled')) THEN 'Available' ELSE old_status END
               AS status
    FROM used GROUP BY resource, resource_id, miles, old_status
"""

SHIPMENT_ORDER_CASCADE = f"""
    WITH cascading AS (
        FROM ({STATUS_REPORTS})
        WHERE new_status <> previous_status
          AND new_status IN ('PickedUp', 'InTransit', 'Delivered', 'Failed', 'Cancelled')
    )
    SELECT order_id, o.status AS old_status, coalesce(arg_max(new_status, turn), o.status) AS status,
           arg_max(shipment_id, turn) AS shipment_id, count(turn) AS cascades
    FROM freight_orders o LEFT JOIN cascading USING (order_id)
    GROUP BY order_id, o.status
"""

SHIPMENT_COMPLETION = f"""
    WITH completed AS (
        SELECT shipment_id, count(*) AS completions, max(requested_at) AS completed_at, arg_max(pod_path, turn) AS pod,
               arg_max(miles_logged, turn) AS miles, string_agg(notes, ' | ' ORDER BY turn) AS notes
        FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'complete_shipment' GROUP BY shipment_id
    )
    SELECT shipment_id, order_id, 'Delivered' AS status, completions, completed_at AS actual_delivery_time,
           completed_at AS end_time, coalesce(pod, proof_of_delivery_path) AS proof_of_delivery_path,
           coalesce(miles, miles_logged) AS miles_logged,
           coalesce(driver_notes || ' | ' || notes, notes, driver_notes) AS driver_notes,
           CASE WHEN o.status IS NOT NULL AND bool_or(s.status <> 'Delivered') OVER (PARTITION BY order_id)
                THEN 'Delivered' ELSE o.status END AS order_status
    FROM completed JOIN shipments s USING (shipment_id) LEFT JOIN freight_orders o USING (order_id)
"""

SHIPMENT_FAILURE = f"""
    WITH sent AS (FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'fail_shipment'), failed AS (
        SELECT request_id, s.order_id, s.driver_id, s.vehicle_id,
               CASE WHEN turn = min(turn) OVER same THEN s.status ELSE 'Failed' END AS previous_status,
               'Reason: ' || notes AS audit_text, coalesce(requested_by, 'system') AS changed_by,
               turn = max(turn) OVER same AS is_final
        FROM sent JOIN shipments s USING (shipment_id)
        WINDOW same AS (PARTITION BY shipment_id)
    )
    SELECT request_id, shipment_id, CASE WHEN is_final IS NULL THEN 'shipment_not_found' ELSE 'failed' END AS outcome,
           failed.* EXCLUDE (request_id)
    FROM sent LEFT JOIN failed USING (request_id)
"""

DRIVER_DISPATCH = f"""
    WITH sent AS (
        SELECT request_id, driver_id, vehicle_id, turn, d.status AS driver_status, v.status AS vehicle_status,
               license_expiry_date::DATE - requested_at::DATE AS days_left
        FROM ({DEDUPLICATED_REQUESTS}) LEFT JOIN drivers d USING (driver_id) LEFT JOIN vehicles v USING (vehicle_id)
        WHERE kind = 'assign_driver'
    ), judged AS (
        SELECT *, CASE
            WHEN driver_status IS NULL THEN 'driver_not_found'
            WHEN driver_status <> 'Available' OR EXISTS (
                FROM sent e WHERE e.driver_id = r.driver_id AND e.turn < r.turn AND coalesce(e.days_left, 0) >= 0
            ) THEN 'driver_unavailable'
            WHEN days_left < 0 THEN 'license_expired' ELSE 'dispatched' END AS outcome
        FROM sent r
    )
    SELECT request_id, driver_id, vehicle_id, outcome,
           coalesce(outcome = 'dispatched' AND days_left <= 30, false) AS license_warning,
           CASE WHEN outcome <> 'dispatched' OR vehicle_id IS NULL THEN NULL
                WHEN vehicle_status = 'Available'
                    AND row_number() OVER (PARTITION BY vehicle_id, outcome ORDER BY turn) = 1 THEN 'attached'
                ELSE 'unavailable' END AS vehicle_outcome
    FROM judged
"""

DRIVER_INTAKE = f"""
    WITH sent AS (
        SELECT request_id, requested_at, turn, driver_args.* FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'create_driver'
    ), hired AS (
        FROM sent WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    ), on_file AS (
        SELECT license_number, 0 AS turn FROM drivers UNION ALL SELECT license_number, turn FROM hired
    ), created AS (
        SELECT request_id,
               (SELECT coalesce(max(driver_id), 0) FROM drivers) + row_number() OVER (ORDER BY turn) AS driver_id,
               license_number, coalesce(hourly_rate, 17) AS hourly_rate, requested_at AS hired_date,
               EXISTS (
                   FROM on_file f
                   WHERE f.turn < h.turn AND lower(rtrim(f.license_number, ' ')) = lower(rtrim(h.license_number, ' '))
               ) AS duplicate_license
        FROM hired h
    )
    SELECT request_id, CASE WHEN driver_id IS NULL THEN 'name_required' ELSE 'created' END AS outcome,
           created.* EXCLUDE (request_id)
    FROM sent LEFT JOIN created USING (request_id)
"""

DRIVER_STATUS_TRANSITIONS = f"""
    WITH RECURSIVE sent AS MATERIALIZED (
        SELECT request_id, driver_id, new_status, row_number() OVER (PARTITION BY driver_id ORDER BY turn) AS step
        FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'driver_status'
    ), walked AS (
        SELECT driver_id, 0::BIGINT AS step, false AS was_allowed, status AS status_before, status AS status_after
        FROM drivers
        UNION ALL
        SELECT w.driver_id, s.step,
               (w.status_after = 'Available' AND new_status IN ('OnRoute', 'OffDuty'))
                   OR (w.status_after IN ('OnRoute', 'OffDuty', 'LOA') AND new_status = 'Available')
                   OR (w.status_after <> 'Terminated' AND new_status = 'LOA') AS allowed,
               w.status_after, CASE WHEN allowed THEN new_status ELSE w.status_after END
        FROM walked w JOIN sent s ON s.driver_id = w.driver_id AND s.step = w.step + 1
    )
    SELECT request_id, driver_id, new_status,
           CASE WHEN status_before IS NULL THEN 'driver_not_found' WHEN was_allowed THEN 'accepted'
                ELSE 'not_allowed' END AS outcome,
           status_before, status_after
    FROM sent LEFT JOIN walked USING (driver_id, step)
"""

SHIPMENT_EVENT_OUTBOX = f"""
    SELECT request_id, shipment_id, 'ShipmentStatusChanged' AS event_type,
           json_object('shipmentId', shipment_id, 'orderId', order_id, 'driverId', driver_id,
                       'previousStatus', previous_status, 'newStatus', new_status,
                       'timestamp', strftime(requested_at, '%Y-%m-%dT%H:%M:%SZ'))::VARCHAR AS payload
    FROM ({STATUS_REPORTS}) WHERE new_status <> previous_status
"""

DRIVER_LATEST_LOCATION = f"""
    WITH newest AS (
        SELECT driver_id, gps.lat, gps.lng, requested_at
        FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'driver_location' AND gps.lat IS NOT NULL AND gps.lng IS NOT NULL
        QUALIFY turn = max(turn) OVER (PARTITION BY driver_id)
    )
    SELECT d.driver_id, coalesce(lat, last_known_lat) AS last_known_lat,
           coalesce(lng, last_known_lng) AS last_known_lng,
           coalesce(requested_at, last_location_update) AS last_location_update
    FROM drivers d
    LEFT JOIN newest n ON n.driver_id = d.driver_id AND requested_at >= coalesce(last_location_update, requested_at)
"""
