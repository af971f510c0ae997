"""Ingestion of the event topic into a typed table, with a dead-letter table for unprocessable events."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from haulbook.functions.columns import filter_by_all
from haulbook.plans.runs import create_single_row_df
from haulbook.sources import schemas
from haulbook.sources.events import (
    EVENT_COLUMNS,
    EVENT_TYPES,
    parse_events,
    valid_events,
)
from haulbook.sources.warehouse import Transaction, Warehouse

EVENTS = "events"
DEAD_LETTERS = "dead_letters"
DEAD_LETTER_DEPTH = "dead_letter_depth"

log = logging.getLogger(__name__)


def ingest_events(tx: Transaction, messages: DataFrame) -> None:
    """Deduplicate and store valid events, and route invalid ones to the dead-letter table."""
    tx.append_unseen(
        EVENTS, valid_events(messages, *EVENT_TYPES).select(*EVENT_COLUMNS).distinct()
    )
    divert_bad_events(tx, messages)


def divert_bad_events(tx: Transaction, messages: DataFrame) -> None:
    """Write invalid events to the dead-letter table with their rejection reason."""
    write_dead_letters(
        tx, "ingest", parse_events(messages).where(isnotnull("reason")), col("reason")
    )


def filter_messages_for_orders(
    messages: DataFrame, orders: DataFrame
) -> DataFrame | None:
    """Return the messages whose `order_id` is in the materialized `orders`, or None if `orders` is empty."""
    return (
        None
        if orders.isEmpty()
        else messages.join(orders.select("order_id"), "order_id", "left_semi")
    )


def write_dead_letters(
    tx: Transaction, rejected_by: str, events: DataFrame, reason: Column
) -> None:
    """Store a consumer's unprocessable events without duplicates, and alert while any dead letters remain.

    Each dead letter contains the full message, so it can be replayed once the cause is fixed.
    """
    rejection_columns = [lit(rejected_by).alias("rejected_by"), reason.alias("reason")]
    dead_letters = events.select(
        *schemas.TABLES["bus_events"], *rejection_columns
    ).distinct()
    _update_dead_letter_depth(
        tx,
        tx.append_unseen(DEAD_LETTERS, dead_letters, ["event_id", "rejected_by"])
        .rows()
        .count(),
    )


def dismiss_dead_letters(
    store: Warehouse, *, rejected_by: str | None = None, reason: str | None = None
) -> DataFrame:
    """Delete and return the resolved dead letters selected by the filters. The alert clears when none remain."""
    with store.transaction() as tx:
        dismissed = filter_by_all(
            tx[DEAD_LETTERS], rejected_by=rejected_by, reason=reason
        )
        tx.delete(DEAD_LETTERS, dismissed)
        _update_dead_letter_depth(tx, -dismissed.count())
    return dismissed


def _update_dead_letter_depth(tx: Transaction, delta: int) -> None:
    depth = delta + (
        tx[DEAD_LETTER_DEPTH].first().depth if DEAD_LETTER_DEPTH in tx else 0
    )
    tx.replace(
        DEAD_LETTER_DEPTH,
        create_single_row_df(
            tx.spark, checked_at=tx.started_at, depth=depth, alert=depth > 0
        ),
    )
    if depth:
        log.warning("%d events wait in %s", depth, DEAD_LETTERS)
