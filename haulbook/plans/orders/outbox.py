"""Publish order creation and status change events to the outbox for billing and dispatch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when, zeroifnull

from haulbook.functions.clock import format_iso_timestamp
from haulbook.operators.joins import lookup_join
from haulbook.operators.ordered import OrderedGroups, running_row_number
from haulbook.plans.outboxes import ORDER_OUTBOX, append_to_outbox
from haulbook.plans.requests import ARRIVAL_ORDER_COLUMNS
from haulbook.sources.warehouse import Transaction

# Published event count (`sent`) per order. Sequence numbers continue from it to avoid a full outbox scan.
ORDER_EVENT_COUNTS = "order_event_counts"


def publish_events(tx: Transaction, changes: DataFrame) -> None:
    """Append a JSON event to the outbox per status change, skipping no-ops and continuing each order's sequence."""
    status_changes = changes.where(col("status_before") != col("status_after"))
    event_data = status_changes.select(
        *ARRIVAL_ORDER_COLUMNS,
        "order_id",
        "customer_id",
        "status_before",
        "status_after"
    )
    sequenced_changes = (
        OrderedGroups.of(event_data, ["order_id"], ARRIVAL_ORDER_COLUMNS)
        .scan(order_seq=running_row_number())
        .rows
    )
    if ORDER_EVENT_COUNTS in tx:
        event_counts = tx.near(status_changes, "order_id")[ORDER_EVENT_COUNTS]
        sequenced_changes = lookup_join(
            sequenced_changes, event_counts, "order_id"
        ).withColumn("order_seq", col("order_seq") + zeroifnull("sent"))
    event_type = when(col("status_after") == "Cancelled", "OrderCancelled").otherwise(
        "OrderStatusChanged"
    )
    _publish(tx, sequenced_changes, event_type)


def publish_creations(tx: Transaction, new_orders: DataFrame) -> None:
    """Publish the initial `OrderCreated` event for each new order, with a null previous status."""
    initial_status_columns = {
        "status_before": lit(None).cast("string"),
        "status_after": lit("Pending"),
    }
    _publish(
        tx,
        new_orders.withColumns(initial_status_columns).withColumn(
            "order_seq", lit(1).cast("bigint")
        ),
        lit("OrderCreated"),
    )


def _publish(tx: Transaction, changes: DataFrame, event_type: Column) -> None:
    payload_struct = struct(
        col("order_id").alias("orderId"),
        col("customer_id").alias("customerId"),
        col("status_before").alias("previousStatus"),
        col("status_after").alias("newStatus"),
        format_iso_timestamp("requested_at").alias("timestamp"),
    )
    payload = to_json(payload_struct, {"ignoreNullFields": "false"}).alias("payload")
    events = changes.select(
        *ARRIVAL_ORDER_COLUMNS,
        "order_id",
        "customer_id",
        "order_seq",
        event_type.alias("event_type"),
        payload
    )
    tx.upsert(
        ORDER_EVENT_COUNTS,
        events.groupBy("order_id").agg(F.max("order_seq").alias("sent")),
    )
    append_to_outbox(tx, ORDER_OUTBOX, events)
