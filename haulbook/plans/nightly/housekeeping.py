"""Archive old orders and repair data integrity issues."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from haulbook.functions.clock import timestamp_literal
from haulbook.operators.joins import anti_join, union_by_name
from haulbook.operators.scratch import materialize
from haulbook.plans.dispatch.fleet import active_shipments
from haulbook.plans.runs import JobResult, Tally, record_checkpoint
from haulbook.plans.settings import ARCHIVE_AFTER_DAYS
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

ORDERS_ARCHIVE = "orders_archive"
ITEMS_ARCHIVE = "order_items_archive"
ARCHIVED_FIELDS = [
    "order_id",
    "customer_id",
    "order_date",
    "required_date",
    "shipped_date",
    "status",
    "pickup_address",
    "pickup_city",
    "pickup_state",
    "pickup_zip",
    "delivery_address",
    "delivery_city",
    "delivery_state",
    "delivery_zip",
    "total_weight",
    "total_cost",
    "discount_pct",
    "special_instructions",
    "priority",
]
REPAIR_TYPES = ["orphan_item", "terminated_driver", "idle_vehicle"]


def archive_orders(
    store: Warehouse,
    *,
    as_of: datetime,
    days_old: int | None = None,
    with_items: bool = False,
    dry_run: bool = False,
) -> JobResult:
    """Move old delivered and cancelled orders to the archive, including their items if `with_items` is set.

    The insert and delete commit atomically, so an order is always in exactly one of the two tables.
    """
    with store.transaction() as tx:
        is_before_cutoff = col("order_date") < timestamp_literal(
            as_of - timedelta(days=ARCHIVE_AFTER_DAYS.value(tx, days_old))
        )
        closed_orders = tx["freight_orders"].where(
            col("status").isin("Delivered", "Cancelled") & is_before_cutoff
        )
        orders_to_archive = closed_orders.select(
            *ARCHIVED_FIELDS, timestamp_literal(as_of).alias("archived_date")
        )
        metrics = Tally(rows_affected=orders_to_archive.count())
        if not dry_run:
            tx.append_unseen(ORDERS_ARCHIVE, orders_to_archive)
            tx.delete("freight_orders", orders_to_archive)
            if with_items:
                items = tx["order_items"].join(
                    orders_to_archive, "order_id", "left_semi"
                )
                tx.upsert(ITEMS_ARCHIVE, items, ["item_id"])
                tx.delete("order_items", items)
            record_checkpoint(tx, "archive_orders", as_of.date(), metrics)
    return JobResult(orders_to_archive, metrics)


def find_orphan_items(tables: Tables) -> DataFrame:
    return tables["order_items"].join(tables["freight_orders"], "order_id", "left_anti")


def repair_integrity(store: Warehouse, *, dry_run: bool = False) -> JobResult:
    """Delete orphaned items, mark terminated drivers, and release in-use vehicles with no active shipment."""
    with store.transaction() as tx:
        repairs = materialize(_find_required_repairs(tx))
        counts = dict.fromkeys(REPAIR_TYPES, 0) | dict(
            repairs.groupBy("repair").count().collect()
        )
        if not dry_run:
            tx.delete(
                "order_items",
                _filter_repairs_by_type(repairs, "orphan_item", "item_id"),
            )
            tx.update(
                "drivers",
                _filter_repairs_by_type(repairs, "terminated_driver", "driver_id"),
            )
            tx.update(
                "vehicles",
                _filter_repairs_by_type(repairs, "idle_vehicle", "vehicle_id"),
                assigned_driver_id=lit(None),
            )
    return JobResult(repairs, Tally(rows_affected=sum(counts.values()), counts=counts))


def _find_required_repairs(tables: Tables) -> DataFrame:
    status = col("status")
    terminated_drivers = tables["drivers"].where(
        isnotnull("terminated_date") & (status != "Terminated")
    )
    idle_vehicles = anti_join(
        tables["vehicles"].where(status == "InUse"),
        active_shipments(tables),
        "vehicle_id",
    )
    return union_by_name(
        [
            _build_repair_records(
                find_orphan_items(tables), "orphan_item", "item_id", lit(None), None
            ),
            _build_repair_records(
                terminated_drivers,
                "terminated_driver",
                "driver_id",
                status,
                "Terminated",
            ),
            _build_repair_records(
                idle_vehicles, "idle_vehicle", "vehicle_id", status, "Available"
            ),
        ]
    )


def _build_repair_records(
    df: DataFrame,
    repair_type: str,
    key_column: str,
    old_status: Column,
    new_status: str | None,
) -> DataFrame:
    records = df.select(
        lit(repair_type),
        key_column,
        old_status.cast("string"),
        lit(new_status).cast("string"),
    )
    return records.toDF("repair", "record_id", "old_status", "new_status")


def _filter_repairs_by_type(
    repairs: DataFrame, repair_type: str, key_column: str
) -> DataFrame:
    return (
        repairs.where(col("repair") == repair_type)
        .select("record_id", "new_status")
        .toDF(key_column, "status")
    )
