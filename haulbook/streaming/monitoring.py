"""Streaming metrics for shipments and event feed health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when, window

from haulbook import codes
from haulbook.functions.clock import as_date, epoch_micros, micros_between, add_interval
from haulbook.functions.columns import to_indicator, is_true, integer_divide
from haulbook.operators.joins import lookup_join, in_key_range
from haulbook.operators.ordered import OrderedGroups, next_non_null
from haulbook.operators.scratch import materialize
from haulbook.plans.totals import upsert_aggregates
from haulbook.sources.events import ORDER_CHANGE_TYPES, STATUS_TYPES, valid_events
from haulbook.sources.warehouse import Transaction
from haulbook.streaming.consumer import insert_unseen_rows

DAILY_SHIPMENTS = "daily_shipments"
DAILY_SHIPMENT_LEDGER = "daily_shipment_ledger"
FRESHNESS = "feed_freshness"
FRESHNESS_ALERTS = "feed_freshness_alerts"
FRESHNESS_LEDGER = "feed_freshness_ledger"
PROPAGATION = "status_propagation"
PROPAGATION_LEDGER = "status_propagation_ledger"

LATE_AFTER_HOURS = 24
FRESHNESS_INTERVAL = "30 seconds"
MAX_FEED_LAG_MS = 60_000
PROPAGATION_TIMEOUT_MICROS = 60_000_000
PROPAGATION_TARGET_MS = 2_000


def daily_counters() -> dict[str, Column]:
    """Return the daily counter increments for a shipment event. Late events count only toward `late_events`."""
    is_late = col("published_at") > add_interval("event_time", hours=LATE_AFTER_HOURS)
    status_conditions = {
        status.lower(): col("new_status") == status
        for status in ["Assigned", *codes.TERMINAL_STATUSES]
    }
    on_time_counters = {
        name: to_indicator(condition & ~is_late)
        for name, condition in status_conditions.items()
    }
    return {
        "events": to_indicator(~is_late),
        **on_time_counters,
        "late_events": to_indicator(is_late),
    }


def count_daily_shipments(tx: Transaction, messages: DataFrame) -> None:
    """Count the shipments assigned, delivered, failed and cancelled on each day."""
    counters = daily_counters()
    events = valid_events(messages, "ShipmentStatusChanged").withColumn(
        "event_day", as_date("event_time")
    )
    increments = events.withColumns(counters).select("event_id", "event_day", *counters)
    deltas = insert_unseen_rows(tx, DAILY_SHIPMENT_LEDGER, increments)
    upsert_aggregates(
        tx, DAILY_SHIPMENTS, deltas, "event_day", **dict.fromkeys(counters, F.sum)
    )


def is_lagging() -> Column:
    return col("max_lag_ms") > MAX_FEED_LAG_MS


def measure_freshness(tx: Transaction, messages: DataFrame) -> None:
    """Measure publish lag per tumbling window, with one alert for each window that exceeds the threshold."""
    events = valid_events(messages, *STATUS_TYPES).select(
        "event_id", "event_time", "published_at"
    )
    deltas = insert_unseen_rows(tx, FRESHNESS_LEDGER, events).select(
        window("published_at", FRESHNESS_INTERVAL)["start"].alias("window_start"),
        lit(1).alias("events"),
        col("event_time").alias("newest_event_time"),
        integer_divide(micros_between("event_time", "published_at"), 1000).alias(
            "max_lag_ms"
        ),
    )
    window_metrics = upsert_aggregates(
        tx,
        FRESHNESS,
        deltas,
        "window_start",
        events=F.sum,
        newest_event_time=F.max,
        max_lag_ms=F.max,
    )
    tx.upsert(
        FRESHNESS_ALERTS,
        window_metrics.where(is_lagging()).select("window_start", "max_lag_ms"),
    )


def measure_propagation(tx: Transaction, messages: DataFrame) -> None:
    """Match each shipment status change to its order's first event with the same status within a minute.

    Either event may arrive first, so a match is recomputed whenever a new event with the same order and status
    is close to it in event time.
    """
    events = valid_events(messages, "ShipmentStatusChanged", *ORDER_CHANGE_TYPES)
    status_events = events.where(
        col("new_status").isin(codes.CASCADING_STATUSES)
    ).select(
        "event_id",
        "order_id",
        "shipment_id",
        "new_status",
        "event_time",
        col("event_type").isin(ORDER_CHANGE_TYPES).alias("is_echo"),
    )
    candidates = _append_and_get_join_candidates(tx, status_events)
    # On timestamp ties, shipment events sort before order events so that they can still be matched.
    timelines = OrderedGroups.of(
        candidates, ["order_id", "new_status"], ["event_time", "is_echo", "event_id"]
    )
    paired = timelines.scan(
        echo=next_non_null(when(col("is_echo"), struct("event_id", "event_time")))
    ).rows

    lag_micros = micros_between("event_time", "echo.event_time")
    within_timeout = lag_micros <= PROPAGATION_TIMEOUT_MICROS
    lag_ms = when(within_timeout, integer_divide(lag_micros, 1000))
    lag_metrics = paired.where(~col("is_echo") & col("is_affected")).select(
        "event_id",
        "order_id",
        "shipment_id",
        "new_status",
        when(within_timeout, col("echo.event_id")).alias("order_event_id"),
        lag_ms.alias("lag_ms"),
        is_true(lag_ms < PROPAGATION_TARGET_MS).alias("within_target"),
    )
    tx.upsert(PROPAGATION, lag_metrics)


def _append_and_get_join_candidates(tx: Transaction, events: DataFrame) -> DataFrame:
    """Append new events to the ledger and return them along with the stored events they could match.

    Event time is bucketed into periods the length of the propagation timeout. A new event can affect matches that
    start in its own or the previous bucket, and those end no later than the next bucket.
    """
    ledger_existed = PROPAGATION_LEDGER in tx
    time_bucket = integer_divide(epoch_micros("event_time"), PROPAGATION_TIMEOUT_MICROS)
    new_events = insert_unseen_rows(
        tx, PROPAGATION_LEDGER, events.withColumn("period", time_bucket)
    )
    if not ledger_existed:
        return new_events.withColumn("is_affected", lit(True))
    join_keys = ["order_id", "new_status", "period"]
    shifted = new_events.withColumn("step", explode(lit([-1, 0, 1]))).withColumn(
        "period", expr("period + step")
    )
    buckets = materialize(
        shifted.groupBy(*join_keys).agg((F.min("step") <= 0).alias("is_affected"))
    )
    return materialize(
        lookup_join(
            tx[PROPAGATION_LEDGER].where(in_key_range(buckets, "period")),
            buckets,
            join_keys,
            "inner",
        )
    )
