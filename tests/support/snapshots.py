"""Helpers for writing small test snapshots. Tests specify only the relevant fields; the rest use defaults."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.sources import schemas

NOW = datetime(2025, 9, 30, 23, 30)
TODAY = NOW.date()
LAST_MONTH = datetime(2025, 8, 20, 9)
NEXT_MORNING = datetime(2025, 10, 1, 8)

# Default values for non-nullable columns.
DEFAULTS = {
    "freight_customers": {
        "company_name": "Acme",
        "customer_type": "R",
        "credit_limit": 5000,
        "current_balance": 0,
        "created_date": LAST_MONTH,
        "is_active": True,
    },
    "freight_orders": {
        "customer_id": 1,
        "order_date": LAST_MONTH,
        "status": "Pending",
        "priority": "N",
        "is_billed": False,
        "discount_pct": 0,
        "is_hazmat": False,
    },
    "order_items": {
        "order_id": 1,
        "description": "Crate",
        "quantity": 1,
        "is_fragile": False,
    },
    "drivers": {
        "first_name": "Sam",
        "last_name": "Reed",
        "status": "Available",
        "total_miles_driven": 0,
    },
    "vehicles": {"license_plate": "AB-1", "status": "Available", "current_mileage": 0},
    "shipments": {
        "order_id": 1,
        "driver_id": 1,
        "vehicle_id": 1,
        "assigned_date": LAST_MONTH,
        "status": "Assigned",
    },
    "invoices": {
        "customer_id": 1,
        "order_id": 1,
        "invoice_date": LAST_MONTH,
        "sub_total": 100,
        "tax_amount": 0,
        "discount_amount": 0,
        "total_amount": 100,
        "paid_amount": 0,
        "status": "Sent",
    },
    "payments": {"invoice_id": 1, "payment_date": LAST_MONTH, "amount": 10},
    "pricing_rules": {
        "customer_type": "R",
        "weight_from": 0,
        "weight_to": 99_999,
        "base_rate": 50,
        "per_mile_rate": 1,
        "effective_date": datetime(2020, 1, 1),
        "is_active": True,
    },
    "audit_log": {"changed_date": LAST_MONTH},
    "bus_events": {"published_at": NOW},
    "write_requests": {"requested_at": NEXT_MORNING},
}


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_requests(kind: str, *request_fields: dict) -> list[dict]:
    """Build write requests of one kind. They are processed in the order given unless their fields override it."""
    return [{"kind": kind} | fields for fields in request_fields]


def make_status_event(status: str, event_time: datetime, **headers: object) -> dict:
    """Build a status change event, by default for shipment 1 of order 1."""
    payload = json.dumps(
        {"newStatus": status, "timestamp": f"{event_time.isoformat()}Z"}
    )
    return {
        "event_type": "ShipmentStatusChanged",
        "order_id": 1,
        "shipment_id": 1,
        "payload": payload,
    } | headers


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema. Missing IDs default to the 1-based row number."""
    schema = _arrow_schema(name)
    rows_with_defaults = (
        {schemas.id_column(name): row_id} | DEFAULTS[name] | row
        for row_id, row in enumerate(rows, start=1)
    )
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows_with_defaults], schema
    )


def write_snapshot(snapshot_dir: Path, tables: dict[str, list[dict]]) -> str:
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (dict.fromkeys(schemas.TABLES, []) | tables).items():
        pq.write_table(to_arrow_table(name, rows), snapshot_dir / f"{name}.parquet")
    return str(snapshot_dir)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schemas.TABLES[name])))


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, dict):
        return {
            name: _coerce_value(field_value, data_type.field(name).type)
            for name, field_value in value.items()
        }
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(data_type)
        else value
    )
