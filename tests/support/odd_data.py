"""A small random snapshot covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately corrupt payloads and log messages.
IDs have low cardinality so that requests contend for the same records, and ID 1 is a hot key.
Timestamps fall on and around the boundaries that the jobs check. Every nullable column is sometimes null.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa

from haulbook import codes
from haulbook.sources import schemas
from tests.support.snapshots import NOW

TABLE_SIZES = {
    "freight_customers": 30,
    "freight_orders": 70,
    "order_items": 90,
    "drivers": 16,
    "vehicles": 16,
    "shipments": 90,
    "invoices": 45,
    "payments": 70,
    "pricing_rules": 30,
    "audit_log": 300,
    "bus_events": 500,
    "write_requests": 1000,
}
FOREIGN_KEY_TABLES = {schemas.id_column(name): name for name in TABLE_SIZES} | {
    "record_id": "freight_orders",
    "assigned_driver_id": "drivers",
}
STATUSES = {
    "freight_orders": codes.ORDER_STATUSES + ["Pending", "Delivered", "InTransit"] * 3,
    "drivers": codes.DRIVER_STATUSES + ["Available"] * 5,
    "vehicles": codes.VEHICLE_STATUSES + ["Available"] * 5,
    "shipments": codes.SHIPMENT_STATUSES + ["Delivered"],
    "invoices": codes.INVOICE_STATUSES,
}
BOUNDARY_TIMESTAMPS = [
    NOW,
    *(
        NOW - timedelta(hours=hours)
        for hours in (4.5, 8.5, 23.5, 48.5, 71.5, 168, 191.5, 365 * 24)
    ),
    *(NOW.replace(month=month) for month in (3, 6, 8, 10)),
    datetime(2025, 9, 1),
    datetime(2025, 1, 1),
    # New York DST transitions: the first local time does not exist and the second is ambiguous.
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
JITTER_SECONDS = [0, 0, 0, 1e-6, -1e-6, 1, 2, -2, 2.000001, 60, 60.0005, -3600]
TEXTS = [
    "",
    " ",
    "NULL",
    "%N",
    "a|b",
    'say "hi", then go',
    "c:\\temp\\",
    "two\r\nlines",
]
TEXTS += ["Zürich Mill", " MILL ", "東京", "%7C"]
AMOUNTS = [0, 40, 60, 100, 100, "0.005", "0.01", "99.995", "215.9375", -40, 1000]
COUNTS = [0, 1, 49, 50, 125, -75, 1680]
