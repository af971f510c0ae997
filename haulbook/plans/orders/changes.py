"""The single update path for orders. Every change sets the last-modified columns and is audited unless it is a no-op.

A change is a row with an `order_id`, the originating request or job, and the order's `status_before`, `status_after`,
`cost_before` and `cost_after`. Optionally, `new_discount_pct` sets the discount and `bills` marks the order as billed.
`asked_for` flags a directly requested status change, which also updates the shipped date and appends its `notes`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, max_by, nvl2, struct, when

from haulbook.functions.clock import format_timestamp
from haulbook.functions.columns import ColumnOrName, to_column, is_true
from haulbook.functions.text import format_template, concat_non_null
from haulbook.operators.ordered import OrderedGroups, previous_non_null
from haulbook.operators.scratch import materialize
from haulbook.plans import audit
from haulbook.plans.requests import (
    ARRIVAL_ORDER_COLUMNS,
    arrival_sort_key,
    requesting_user,
    concat_by_arrival,
    last_non_null_by_arrival,
)
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Transaction


def build_change_columns(
    status: ColumnOrName = "status", cost: ColumnOrName = "total_cost"
) -> dict[str, Column]:
    """Build the before and after columns for a row containing its order's stored `status` and `total_cost`."""
    before_columns = {"status_before": col("status"), "cost_before": col("total_cost")}
    return before_columns | {
        "status_after": to_column(status),
        "cost_after": to_column(cost),
    }


def build_sequential_changes(tables: Tables, requests: DataFrame) -> DataFrame:
    """Convert requests to changes in arrival order. A null `status_after` or `cost_after` keeps the previous value."""
    requests_by_order = OrderedGroups.of(requests, ["order_id"], ARRIVAL_ORDER_COLUMNS)
    with_previous_values = requests_by_order.scan(
        last_status=previous_non_null("status_after"),
        last_cost=previous_non_null("cost_after"),
    ).rows
    changes = with_previous_values.join(
        tables["freight_orders"].select("order_id", "status", "total_cost"), "order_id"
    ).withColumns(
        {
            "status_before": coalesce("last_status", "status"),
            "status_after": coalesce("status_after", "last_status", "status"),
            "cost_before": coalesce("last_cost", "total_cost"),
            "cost_after": coalesce("cost_after", "last_cost", "total_cost"),
        }
    )
    return materialize(changes)


def apply_order_changes(
    tx: Transaction, changes: DataFrame, *extra_audit_entries: DataFrame
) -> None:
    """Aggregate and apply the changes per order, then append their audit entries along with `extra_audit_entries`."""
    order_state = struct(
        "status_after", "cost_after", "requested_at", requesting_user().alias("caller")
    )
    aggregations = {"last": max_by(order_state, arrival_sort_key())}
    assignments = {
        "status": col("new.last.status_after"),
        "total_cost": col("new.last.cost_after"),
        "last_modified_date": col("new.last.requested_at"),
        "last_modified_by": col("new.last.caller"),
    }
    if "new_discount_pct" in changes.columns:
        aggregations["discount"] = last_non_null_by_arrival("new_discount_pct")
        assignments["discount_pct"] = coalesce("new.discount", "discount_pct")
    if "bills" in changes.columns:
        aggregations["billed"] = bool_or("bills")
        assignments["is_billed"] = col("is_billed") | is_true(col("new.billed"))
    if "asked_for" in changes.columns:
        status = col("status_after")
        is_direct_request = col("asked_for")
        shipped_date_update = struct(
            when(status == "Delivered", col("requested_at")).alias("date")
        )
        note = format_template(
            " | {time}: {notes}", time=format_timestamp("requested_at")
        )
        aggregations["shipped"] = last_non_null_by_arrival(
            when(
                is_direct_request & status.isin("Delivered", "Cancelled"),
                shipped_date_update,
            )
        )
        aggregations["added_notes"] = concat_by_arrival(
            when(is_direct_request, note), ""
        )
        assignments["shipped_date"] = nvl2(
            col("new.shipped"), col("new.shipped.date"), col("shipped_date")
        )
        assignments["special_instructions"] = concat_non_null(
            "", "special_instructions", "new.added_notes"
        )
    order_updates = changes.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    tx.update("freight_orders", order_updates, **assignments)
    audit.append_entries(
        tx, audit.build_order_update_entries(changes), *extra_audit_entries
    )
