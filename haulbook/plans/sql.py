"""DuckDB SQL fragments shared by the `sql` modules of several domains."""

# Deduplicated write requests; `turn` is the sequence number in processing order.
DEDUPLICATED_REQUESTS = """
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM write_requests)
"""

# Deduplicated events with parsed payload fields and a rejection reason (null for valid events).
PARSED_EVENTS = r"""
    SELECT
        *,
        CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
        event_type NOT IN ('ShipmentCompleted', 'ShipmentFailed') AS has_status,
        json_extract_string(body, '$.newStatus') AS new_status,
        regexp_extract(json_extract_string(body, '$.timestamp'),
                       '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|\+00:00)$', 1) AS sent_time,
        CASE WHEN has_status THEN TRY_CAST(sent_time AS TIMESTAMP) ELSE published_at END AS event_time,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(event_type, '') NOT IN ('OrderCreated', 'OrderStatusChanged', 'OrderCancelled',
                'ShipmentStatusChanged', 'ShipmentCompleted', 'ShipmentFailed') THEN 'unknown_type'
            WHEN order_id IS NULL OR (event_type LIKE 'Shipment%' AND shipment_id IS NULL) THEN 'missing_id'
            WHEN has_status AND event_time IS NULL THEN 'bad_timestamp'
            WHEN has_status AND coalesce(new_status, '') NOT IN ('Pending', 'Assigned', 'PickedUp', 'InTransit',
                'Delivered', 'Failed', 'Cancelled', 'OnHold') THEN 'bad_status'
        END AS reason
    FROM (SELECT DISTINCT * FROM bus_events)
"""

VALID_EVENTS = f"SELECT * FROM ({PARSED_EVENTS}) WHERE reason IS NULL"

CASCADING_EVENTS = f"""
    {VALID_EVENTS}
      AND event_type = 'ShipmentStatusChanged'
      AND new_status IN ('PickedUp', 'InTransit', 'Delivered', 'Failed', 'Cancelled')
"""
