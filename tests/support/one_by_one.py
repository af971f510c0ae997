"""Reference implementation for the parallel replay: applies write requests sequentially to plain dictionaries."""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CHANGED_TABLES = [
    "freight_customers",
    "freight_orders",
    "drivers",
    "vehicles",
    "shipments",
    "invoices",
    "payments",
]


class Record(dict):
    """A row with attribute access to its fields. Missing fields return None."""

    __getattr__ = dict.get


def round_half_up(amount: Decimal, scale: int) -> Decimal:
    return Decimal(amount).quantize(Decimal(10) ** -scale, ROUND_HALF_UP) + 0


def coalesce(value: object, default: object) -> object:
    return default if value is None else value
