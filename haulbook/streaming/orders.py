"""Event-driven order status updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from haulbook.functions.columns import is_true
from haulbook.operators.joins import union_by_name
from haulbook.operators.ordered import OrderedGroups, previous_non_null
from haulbook.operators.scratch import materialize
from haulbook.operators.state_machine import StatusRules
from haulbook.operators.threads import run_concurrently
from haulbook.plans.orders.changes import build_change_columns, apply_order_changes
from haulbook.plans.orders.outbox import publish_events
from haulbook.plans.requests import ARRIVAL_ORDER_COLUMNS, SYSTEM_USER
from haulbook.sources.events import ORDER_CHANGE_TYPES, cascading_events, valid_events
from haulbook.sources.warehouse import Transaction
from haulbook.streaming.consumer import insert_unseen_rows
from haulbook.streaming.ingest import write_dead_letters, filter_messages_for_orders

LATEST_SHIPMENT_EVENTS = "latest_shipment_events"
ORDER_EVENT_LEDGER = "order_event_ledger"
ORDER_STATES = "order_states"
REJECTED_ORDER_EVENTS = "rejected_order_events"

EVENT_ORDER = ["event_time", "event_id"]

# Allowed status transitions in the event-driven order service. These are stricter than the batch rules.
SERVICE_STATUS_RULES = StatusRules(
    {
        "Pending": ["Assigned", "Cancelled"],
        "Assigned": ["PickedUp"],
        "PickedUp": ["InTransit"],
        "InTransit": ["Delivered", "Failed"],
    },
    from_anywhere=["OnHold"],
)


def follow_shipments(tx: Transaction, messages: DataFrame) -> None:
    """Set each order's status from its latest shipment event. An older event never overwrites a newer one.

    The order is stamped with that event's time. Every intermediate status change is written to the audit log and
    the order outbox in event order. Events older than one applied in an earlier batch are ignored.
    """
    latest = F.max(struct(*EVENT_ORDER, "new_status", "shipment_id")).alias("latest")
    tables = tx.near(messages, "order_id")
    events = cascading_events(messages).groupBy("order_id", *EVENT_ORDER).agg(latest)
    if LATEST_SHIPMENT_EVENTS in tx:
        last_applied = tables[LATEST_SHIPMENT_EVENTS].withColumnRenamed(
            "latest", "followed"
        )
        events = events.join(last_applied, "order_id", "left").where(
            ~is_true(col("latest") <= col("followed"))
        )
    orders = tables["freight_orders"].select(
        "order_id", "customer_id", "status", "total_cost"
    )
    events = materialize(
        events.select("order_id", "latest").join(orders, "order_id", "left")
    )
    request_columns = {
        "requested_at": col("latest.event_time"),
        "request_id": col("latest.event_id"),
        "requested_by": lit(SYSTEM_USER),
    }
    transitions = events.where(isnotnull("status")).withColumns(
        build_change_columns(status="latest.new_status") | request_columns
    )
    with_last_status = (
        OrderedGroups.of(transitions, ["order_id"], ARRIVAL_ORDER_COLUMNS)
        .scan(last_status=previous_non_null("status_after"))
        .rows
    )
    changes = materialize(
        with_last_status.withColumn("status_before", coalesce("last_status", "status"))
    )

    def update_orders() -> None:
        tx.upsert(
            LATEST_SHIPMENT_EVENTS,
            changes.groupBy("order_id").agg(F.max("latest").alias("latest")),
        )
        apply_order_changes(tx, changes)

    def dead_letter_unmatched_events() -> None:
        unmatched_messages = filter_messages_for_orders(
            messages, events.where(isnull("status"))
        )
        if unmatched_messages is not None:
            write_dead_letters(
                tx,
                "order_status",
                cascading_events(unmatched_messages),
                lit("unknown_order"),
            )

    run_concurrently(
        tx.spark,
        [
            update_orders,
            lambda: publish_events(tx, changes),
            dead_letter_unmatched_events,
        ],
    )


def enforce_status_rules(tx: Transaction, messages: DataFrame) -> None:
    """Update each order's status using the service's transition rules, and record rejected events.

    Each order resumes from its stored state. Only an event older than the order's last event can invalidate
    earlier results, in which case the order's full event history is replayed.
    """
    events = valid_events(messages, *ORDER_CHANGE_TYPES).select(
        "event_id", "event_time", "order_id", "new_status"
    )
    new_events = insert_unseen_rows(tx, ORDER_EVENT_LEDGER, events)
    if ORDER_STATES not in tx:
        _validate_transitions(
            tx, new_events.withColumn("status_before", lit("Pending"))
        )
        return

    earliest_events = new_events.groupBy("order_id").agg(
        F.min(struct(*EVENT_ORDER)).alias("earliest")
    )
    affected_orders = materialize(
        earliest_events.join(
            tx.near(new_events, "order_id")[ORDER_STATES], "order_id", "left"
        )
    )
    is_late = is_true(col("earliest") < col("last_event"))
    orders_to_resume = affected_orders.where(~is_late)
    orders_to_replay = affected_orders.where(is_late)
    initial_statuses = orders_to_resume.select(
        "order_id", coalesce("status", lit("Pending")).alias("status_before")
    )
    pending_events = new_events.join(initial_statuses, "order_id")
    if not orders_to_replay.isEmpty():
        ledger = tx.near(orders_to_replay, "order_id")[ORDER_EVENT_LEDGER]
        replay_events = materialize(
            ledger.join(orders_to_replay, "order_id", "left_semi")
        )
        tx.delete(REJECTED_ORDER_EVENTS, replay_events)
        pending_events = pending_events.unionByName(
            replay_events.withColumn("status_before", lit("Pending"))
        )
    _validate_transitions(tx, materialize(pending_events), orders_to_resume)


def _validate_transitions(
    tx: Transaction, events: DataFrame, *previous_states: DataFrame
) -> None:
    """Validate events starting from each order's `status_before`, and merge the results with any previous states."""
    validated = materialize(
        SERVICE_STATUS_RULES.judge(events, ["order_id"], EVENT_ORDER)
    )
    is_accepted = col("accepted")
    sort_key = struct(*EVENT_ORDER)
    deltas = validated.select(
        "order_id",
        col("status_after").alias("status"),
        is_accepted.cast("bigint").alias("accepted"),
        (~is_accepted).cast("bigint").alias("rejected"),
        when(~is_accepted, col("event_id")).alias("first_rejected_event_id"),
        sort_key.alias("last_event"),
    )
    first_rejected = min_by(
        "first_rejected_event_id", when(col("rejected") > 0, col("last_event"))
    )
    states = (
        union_by_name([deltas, *previous_states])
        .groupBy("order_id")
        .agg(
            max_by("status", "last_event").alias("status"),
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
            first_rejected.alias("first_rejected_event_id"),
            F.max("last_event").alias("last_event"),
        )
    )
    tx.upsert(ORDER_STATES, states)
    rejections = validated.where(~is_accepted).select(
        "event_id", "event_time", "order_id", "new_status", "status_before"
    )
    tx.append(REJECTED_ORDER_EVENTS, rejections)
