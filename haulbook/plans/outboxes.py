"""Shared outbox helpers for assigning event ids and reading events in the event topic's schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulbook.operators.joins import union_by_name
from haulbook.operators.numbering import with_position
from haulbook.plans.requests import ARRIVAL_ORDER_COLUMNS
from haulbook.sources import schemas
from haulbook.sources.snapshot import Tables
from haulbook.sources.stored import MissingTable, conform_to_schema
from haulbook.sources.warehouse import Transaction

ORDER_OUTBOX = "order_outbox"
SHIPMENT_OUTBOX = "shipment_outbox"
OUTBOXES = [ORDER_OUTBOX, SHIPMENT_OUTBOX]


def append_to_outbox(tx: Transaction, outbox: str, events: DataFrame) -> None:
    """Append events with ids increasing in request order. Ids are interleaved across outboxes to keep them unique."""
    numbered = with_position(
        events, [*ARRIVAL_ORDER_COLUMNS, "event_type", "payload"], "turn"
    )
    sequence_number = col("turn") + tx.highest_id(outbox) // len(OUTBOXES)
    event_id = sequence_number * len(OUTBOXES) + OUTBOXES.index(outbox)
    tx.append(outbox, numbered.select(event_id.alias("event_id"), *events.columns))


def outbox_messages(tables: Tables) -> DataFrame:
    """Return events from both outboxes in the event topic's schema, so that every consumer can read them."""
    outboxes = [tables[name] for name in OUTBOXES if name in tables]
    if not outboxes:
        raise MissingTable("no job has published an event yet")
    return conform_to_schema(
        union_by_name(outboxes).withColumnRenamed("requested_at", "published_at"),
        schemas.TABLES["bus_events"],
    )
