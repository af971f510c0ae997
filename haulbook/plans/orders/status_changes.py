"""Apply order status changes that originate from a shipment or an external system.

A status change is a row with an `order_id`, its `status_before` and `status_after`, its `customer_id` and
`total_cost`, and the originating request.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null

from haulbook.operators.scratch import materialize
from haulbook.plans import audit
from haulbook.plans.orders.changes import build_change_columns, apply_order_changes
from haulbook.plans.orders.outbox import publish_events
from haulbook.plans.requests import SYSTEM_USER
from haulbook.sources.warehouse import Transaction, Warehouse


def with_unchanged_cost(changes: DataFrame) -> DataFrame:
    return changes.withColumns(
        dict.fromkeys(["cost_before", "cost_after"], col("total_cost"))
    )


def store_cascaded_changes(
    tx: Transaction, changes: DataFrame, *extra_audit_entries: DataFrame
) -> None:
    """Apply and audit cascaded, status-only changes and publish their events."""
    apply_order_changes(tx, with_unchanged_cost(changes), *extra_audit_entries)
    publish_events(tx, changes)


def merge_order_version(
    store: Warehouse,
    source_orders: DataFrame,
    *,
    as_of: datetime,
    changed_by: str = SYSTEM_USER
) -> DataFrame:
    """Merge statuses and costs from a newer order table version; timestamp and audit changes and publish events."""
    with store.transaction() as tx:
        columns = ["order_id", "status", "total_cost"]
        new_values = source_orders.select(*columns).toDF(
            "order_id", "new_status", "new_cost"
        )
        matched_orders = (
            tx["freight_orders"]
            .select(*columns, "customer_id")
            .join(new_values, "order_id")
        )
        changed_orders = matched_orders.where(
            ~(equal_null("status", "new_status") & equal_null("total_cost", "new_cost"))
        )
        changes = materialize(changed_orders).withColumns(
            build_change_columns("new_status", "new_cost")
        )
        changes = audit.with_job_metadata(changes, as_of, changed_by)
        apply_order_changes(tx, changes)
        publish_events(tx, changes)
    return audit.build_order_update_entries(changes).drop("request_id")
