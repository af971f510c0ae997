"""Schemas of the operational tables. The first column of each table is its id."""

from collections.abc import Mapping

from haulbook.functions.money import MONEY

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
WEIGHT = "decimal(10,2)"
LENGTH = "decimal(8,2)"
PERCENT = "decimal(5,2)"
DEGREES = "decimal(9,6)"

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _to_struct_ddl(**fields: str) -> str:
    return (
        "struct<" + ",".join(f"{name}:{dtype}" for name, dtype in fields.items()) + ">"
    )


_ROUTE_COLUMNS = {
    "pickup_address": TEXT,
    "pickup_city": TEXT,
    "pickup_state": TEXT,
    "pickup_zip": TEXT,
    "delivery_address": TEXT,
    "delivery_city": TEXT,
    "delivery_state": TEXT,
    "delivery_zip": TEXT,
}

_CONTACT_COLUMNS = {
    "company_name": TEXT,
    "contact_name": TEXT,
    "address": TEXT,
    "city": TEXT,
    "state": TEXT,
    "zip_code": TEXT,
    "phone": TEXT,
}

TABLES: dict[str, Columns] = {
    "freight_customers": {
        "customer_id": ID,
        "account_num": TEXT,
        **_CONTACT_COLUMNS,
        "fax": TEXT,
        "email": TEXT,
        "customer_type": TEXT,
        "credit_limit": MONEY,
        "current_balance": MONEY,
        "created_date": TIME,
        "is_active": "boolean",
        "notes": TEXT,
        "sales_rep_name": TEXT,
    },
    "freight_orders": {
        "order_id": ID,
        "customer_id": ID,
        "order_date": TIME,
        "required_date": TIME,
        "shipped_date": TIME,
        "status": TEXT,
        **_ROUTE_COLUMNS,
        "total_weight": WEIGHT,
        "special_instructions": TEXT,
        "priority": TEXT,
        "estimated_miles": "int",
        "total_cost": MONEY,
        "is_billed": "boolean",
        "discount_pct": PERCENT,
        "created_by": TEXT,
        "last_modified_by": TEXT,
        "last_modified_date": TIME,
        "insurance_value": MONEY,
        "is_hazmat": "boolean",
    },
    "order_items": {
        "item_id": ID,
        "order_id": ID,
        "description": TEXT,
        "quantity": "int",
        "weight_lbs": WEIGHT,
        "length_in": LENGTH,
        "width_in": LENGTH,
        "height_in": LENGTH,
        "is_fragile": "boolean",
        "unit_cost": MONEY,
    },
    "drivers": {
        "driver_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "license_number": TEXT,
        "license_expiry_date": TIME,
        "phone": TEXT,
        "cell_phone": TEXT,
        "email": TEXT,
        "status": TEXT,
        "hired_date": TIME,
        "terminated_date": TIME,
        "hourly_rate": MONEY,
        "total_miles_driven": "int",
        "home_base": TEXT,
        "emergency_contact": TEXT,
        "emergency_phone": TEXT,
        "last_known_lat": DEGREES,
        "last_known_lng": DEGREES,
        "last_location_update": TIME,
    },
    "vehicles": {
        "vehicle_id": ID,
        "license_plate": TEXT,
        "make": TEXT,
        "model": TEXT,
        "model_year": "int",
        "max_weight_lbs": WEIGHT,
        "vehicle_type": TEXT,
        "status": TEXT,
        "last_service_date": TIME,
        "next_service_due": TIME,
        "current_mileage": "int",
        "assigned_driver_id": ID,
        "notes": TEXT,
    },
    "shipments": {
        "shipment_id": ID,
        "order_id": ID,
        "driver_id": ID,
        "vehicle_id": ID,
        "assigned_date": TIME,
        "start_time": TIME,
        "end_time": TIME,
        "status": TEXT,
        "actual_pickup_time": TIME,
        "actual_delivery_time": TIME,
        "failure_reason": TEXT,
        "proof_of_delivery_path": TEXT,
        "driver_notes": TEXT,
        "miles_logged": "int",
    },
    "invoices": {
        "invoice_id": ID,
        "customer_id": ID,
        "order_id": ID,
        "invoice_date": TIME,
        "due_date": TIME,
        "sub_total": MONEY,
        "tax_amount": MONEY,
        "discount_amount": MONEY,
        "total_amount": MONEY,
        "paid_amount": MONEY,
        "status": TEXT,
        "notes": TEXT,
        "created_by": TEXT,
        "sent_date": TIME,
    },
    "payments": {
        "payment_id": ID,
        "invoice_id": ID,
        "payment_date": TIME,
        "amount": MONEY,
        "payment_method": TEXT,
        "reference_number": TEXT,
        "processed_by": TEXT,
        "notes": TEXT,
    },
    "pricing_rules": {
        "rule_id": ID,
        "customer_type": TEXT,
        "weight_from": WEIGHT,
        "weight_to": WEIGHT,
        "base_rate": MONEY,
        "per_mile_rate": MONEY,
        "effective_date": TIME,
        "expiry_date": TIME,
        "is_active": "boolean",
    },
    "audit_log": {
        "log_id": ID,
        "table_name": TEXT,
        "record_id": ID,
        "action": TEXT,
        "old_values": TEXT,
        "new_values": TEXT,
        "changed_by": TEXT,
        "changed_date": TIME,
    },
    "bus_events": {
        "event_id": ID,
        "published_at": TIME,
        "event_type": TEXT,
        "customer_id": ID,
        "order_id": ID,
        "shipment_id": ID,
        "driver_id": ID,
        "payload": TEXT,
    },
    "write_requests": {
        "request_id": ID,
        "requested_at": TIME,
        "kind": TEXT,
        "requested_by": TEXT,
        "customer_id": ID,
        "order_id": ID,
        "shipment_id": ID,
        "driver_id": ID,
        "vehicle_id": ID,
        "invoice_id": ID,
        "new_status": TEXT,
        "notes": TEXT,
        "miles_logged": "int",
        "pod_path": TEXT,
        "discount_pct": PERCENT,
        "gps": _to_struct_ddl(lat=DEGREES, lng=DEGREES, speed="int", heading="int"),
        "customer_args": _to_struct_ddl(
            **_CONTACT_COLUMNS,
            email=TEXT,
            customer_type=TEXT,
            credit_limit=MONEY,
            is_active="boolean",
            sales_rep_name=TEXT,
        ),
        "order_args": _to_struct_ddl(
            required_date=TIME,
            **_ROUTE_COLUMNS,
            total_weight=WEIGHT,
            priority=TEXT,
            estimated_miles="int",
            is_hazmat="boolean",
        ),
        "driver_args": _to_struct_ddl(
            first_name=TEXT,
            last_name=TEXT,
            license_number=TEXT,
            license_expiry_date=TIME,
            cell_phone=TEXT,
            hourly_rate=MONEY,
            home_base=TEXT,
        ),
        "payment_args": _to_struct_ddl(
            amount=MONEY, payment_method=TEXT, reference_number=TEXT
        ),
    },
}

# Optional snapshot table of settings as string key-value pairs. If it is absent, jobs use their defaults.
SYSTEM_SETTINGS = "system_settings"

DECLARED = {**TABLES, SYSTEM_SETTINGS: {"setting_key": TEXT, "setting_value": TEXT}}


def id_column(table: str) -> str:
    return next(iter(TABLES[table]))
