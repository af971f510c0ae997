"""Hourly traffic on the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, window

from haulbook.functions.columns import to_indicator
from haulbook.plans.totals import upsert_aggregates
from haulbook.sources.events import EVENT_TYPES, parse_events
from haulbook.sources.warehouse import Transaction
from haulbook.streaming.consumer import insert_unseen_rows

HOURLY_TRAFFIC = "hourly_traffic"
TRAFFIC_LEDGER = "hourly_traffic_ledger"


def count_traffic(tx: Transaction, messages: DataFrame) -> None:
    """Upsert deduplicated event counts by publish hour and event type, with no cutoff for late events."""
    events = parse_events(messages).select(
        "event_id",
        window("published_at", "1 hour")["start"].alias("hour_start"),
        when(col("event_type").isin(EVENT_TYPES), col("event_type"))
        .otherwise("Other")
        .alias("event_type"),
        to_indicator(isnotnull("reason")).alias("unusable"),
    )
    deltas = insert_unseen_rows(tx, TRAFFIC_LEDGER, events).withColumn("events", lit(1))
    upsert_aggregates(
        tx,
        HOURLY_TRAFFIC,
        deltas,
        "hour_start",
        "event_type",
        events=F.sum,
        unusable=F.sum,
    )
