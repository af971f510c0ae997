"""Predefined streaming queries. Each streams all available data from a snapshot folder into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulbook.presets import SNAPSHOT_TIME
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse
from haulbook.streaming import billing, ingest, monitoring, orders, positions, traffic
from haulbook.streaming.consumer import Consumer, process_available


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return unprocessable events with their rejection reasons."""
    dead_letters = _run_consumer(ingest.divert_bad_events, spark, folder)[
        ingest.DEAD_LETTERS
    ]
    return dead_letters.select("event_id", "event_type", "reason", "payload")


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return all valid events, typed and deduplicated."""
    return _run_consumer(ingest.ingest_events, spark, folder)[ingest.EVENTS]


def stream_invoice_on_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoices created from delivery events."""
    store = _run_consumer(
        billing.invoice_on_delivery, spark, folder, priced_at=SNAPSHOT_TIME
    )
    new_invoices = store["invoices"].join(
        store[billing.DELIVERY_INVOICE_LOG], ["order_id", "invoice_id"]
    )
    return new_invoices.select(
        "order_id",
        "invoice_id",
        "idempotency_key",
        "customer_id",
        "invoice_date",
        "sub_total",
        "discount_amount",
        "total_amount",
        "status",
    )


def stream_balance_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's balance, aggregated from the invoice and payment streams."""
    snapshot = Snapshot(spark, folder)
    store = Warehouse.scratch(spark)
    movements = billing.account_movements(
        snapshot.stream("invoices"), snapshot.stream("payments")
    )
    process_available(store, billing.project_balances, movements)
    return store[billing.PROJECTED_BALANCES]


def stream_order_status_from_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status after applying shipment events, along with the event that set it."""
    store = _run_consumer(orders.follow_shipments, spark, folder)
    orders_with_events = store["freight_orders"].join(
        store[orders.LATEST_SHIPMENT_EVENTS], "order_id", "left"
    )
    status_at = col("latest.event_time").alias("status_at")
    return orders_with_events.select(
        "order_id", "status", status_at, "latest.shipment_id", "latest.event_id"
    )


def stream_order_status_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status under the stricter service rules, with accepted and rejected event counts."""
    return _run_consumer(orders.enforce_status_rules, spark, folder)[
        orders.ORDER_STATES
    ].drop("last_event")


def stream_driver_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's last known position after applying the location reports."""
    store = _run_consumer(positions.track_drivers, spark, folder, "write_requests")
    drivers = (
        store["drivers"]
        .join(store[positions.LATEST_POSITIONS], "driver_id", "left")
        .fillna({"fixes": 0})
    )
    return drivers.select(
        "driver_id", "last_known_lat", "last_known_lng", "last_location_update", "fixes"
    )


def stream_daily_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily shipment counts."""
    return _run_consumer(monitoring.count_daily_shipments, spark, folder)[
        monitoring.DAILY_SHIPMENTS
    ]


def stream_freshness_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed lag for each 30-second window."""
    store = _run_consumer(monitoring.measure_freshness, spark, folder)
    return store[monitoring.FRESHNESS].withColumn("alert", monitoring.is_lagging())


def stream_status_propagation_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return how long each shipment status change took to propagate to its order."""
    return _run_consumer(monitoring.measure_propagation, spark, folder)[
        monitoring.PROPAGATION
    ]


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of published and invalid events by event type."""
    return _run_consumer(traffic.count_traffic, spark, folder)[traffic.HOURLY_TRAFFIC]


def _run_consumer(
    consumer: Consumer,
    spark: SparkSession,
    folder: str,
    source_table: str = "bus_events",
    **options: object
) -> Warehouse:
    store = Warehouse.scratch(spark, folder)
    process_available(
        store, consumer, Snapshot(spark, folder).stream(source_table), **options
    )
    return store
