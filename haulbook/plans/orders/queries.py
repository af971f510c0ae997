"""Predefined order queries over a snapshot folder. Each job runs in its own scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.columns import is_true
from haulbook.functions.money import to_money, money_sum
from haulbook.plans.billing.balances import compute_open_balances
from haulbook.plans.orders import views
from haulbook.plans.orders.outbox import publish_events
from haulbook.plans.outboxes import ORDER_OUTBOX
from haulbook.presets import SNAPSHOT_TIME
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customers' orders from the past year, excluding cancelled orders."""
    return views.order_history(Snapshot(spark, folder), as_of=SNAPSHOT_TIME)


def customer_order_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders, paginated at 50 per page."""
    return views.order_pages(Snapshot(spark, folder))


def order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per order with its customer, items and shipments."""
    return views.order_records(Snapshot(spark, folder))


def order_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 500 most recent search results for delivered orders placed in 2025."""
    start = datetime(2025, 1, 1)
    end = datetime(2025, 9, 30)
    return views.search_orders(
        Snapshot(spark, folder), status="Delivered", start=start, end=end
    )


def pending_order_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dispatch queue of orders awaiting a driver."""
    return views.pending_queue(Snapshot(spark, folder), as_of=SNAPSHOT_TIME)


def _get_published_events(store: Warehouse) -> DataFrame:
    return store[ORDER_OUTBOX].select(
        "request_id", "order_id", "order_seq", "event_type", "payload"
    )
