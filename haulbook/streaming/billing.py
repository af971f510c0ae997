"""Streaming invoice generation and customer balance updates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, zeroifnull

from haulbook.functions.money import money_sum
from haulbook.operators.joins import union_by_name
from haulbook.operators.scratch import materialize
from haulbook.plans.billing.invoicing import (
    billable_orders,
    issue_invoices,
    order_key,
    uninvoiced,
)
from haulbook.plans.requests import SYSTEM_USER
from haulbook.plans.totals import upsert_aggregates
from haulbook.sources.events import valid_events
from haulbook.sources.warehouse import Transaction
from haulbook.streaming.consumer import insert_unseen_rows
from haulbook.streaming.ingest import write_dead_letters, filter_messages_for_orders

DELIVERY_INVOICE_LOG = "delivery_invoice_log"
PROJECTED_BALANCES = "projected_balances"
PROJECTED_INVOICES = "projected_invoices"
PROJECTED_PAYMENTS = "projected_payments"
PENDING_PAYMENTS = "waiting_payments"


def invoice_on_delivery(
    tx: Transaction, messages: DataFrame, *, priced_at: datetime | None = None
) -> None:
    """Invoice each delivered order that has no invoice. Processed orders are logged permanently for idempotency.

    Orders without a cost are priced at the rates in effect at delivery, or at `priced_at` if given.
    """
    delivered = (
        _get_delivery_events(messages)
        .groupBy("order_id")
        .agg(F.min("event_time").alias("invoice_date"))
    )
    orders = billable_orders(tx.near(messages, "order_id"))
    delivered = materialize(
        tx.unseen(DELIVERY_INVOICE_LOG, delivered).join(orders, "order_id", "left")
    )
    matched_orders = delivered.where(isnotnull("customer_id"))
    uninvoiced_orders = uninvoiced(tx.near(matched_orders, "order_id"), matched_orders)
    invoices = issue_invoices(
        tx, uninvoiced_orders.withColumn("created_by", lit(SYSTEM_USER)), priced_at
    )
    processed = matched_orders.select("order_id", order_key().alias("idempotency_key"))
    tx.append(
        DELIVERY_INVOICE_LOG,
        processed.join(invoices.select("order_id", "invoice_id"), "order_id", "left"),
    )
    unmatched_messages = filter_messages_for_orders(
        messages, delivered.where(isnull("customer_id"))
    )
    if unmatched_messages is not None:
        write_dead_letters(
            tx,
            "invoicing",
            _get_delivery_events(unmatched_messages),
            lit("unknown_order_or_customer"),
        )


def account_movements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Union the invoice and payment streams. Only payment rows have a `payment_id`."""
    charges = invoices.select(
        "invoice_id",
        "customer_id",
        (col("status") == "Void").alias("is_void"),
        (col("sub_total") + col("tax_amount")).alias("charged"),
        col("discount_amount").alias("discounts"),
        col("invoice_date").alias("moved_at"),
    )
    receipts = payments.select(
        "payment_id",
        "invoice_id",
        col("amount").alias("paid"),
        col("payment_date").alias("moved_at"),
    )
    return union_by_name([charges, receipts])


def project_balances(tx: Transaction, movements: DataFrame) -> None:
    """Apply new movements to customer balances. Payments are buffered until their invoice arrives."""
    is_payment = isnotnull("payment_id")
    charges = movements.where(~is_payment).drop("payment_id", "paid")
    receipts = movements.where(is_payment).select(
        "payment_id", "invoice_id", "paid", "moved_at"
    )
    charges = insert_unseen_rows(tx, PROJECTED_INVOICES, charges)
    receipts = insert_unseen_rows(tx, PROJECTED_PAYMENTS, receipts)
    if PENDING_PAYMENTS in tx:
        pending_payments = tx.near(charges, "invoice_id")[PENDING_PAYMENTS]
        matched_payments = materialize(
            pending_payments.join(charges, "invoice_id", "left_semi")
        )
        tx.delete(PENDING_PAYMENTS, matched_payments)
        receipts = receipts.unionByName(matched_payments)

    invoices = tx.near(receipts, "invoice_id")[PROJECTED_INVOICES].select(
        "invoice_id", "customer_id", "is_void"
    )
    tx.append(
        PENDING_PAYMENTS,
        receipts.join(invoices, "invoice_id", "left_anti"),
        ["payment_id"],
    )
    non_void_movements = union_by_name(
        [charges, receipts.join(invoices, "invoice_id")]
    ).where(~col("is_void"))
    deltas = non_void_movements.withColumns(
        {
            "balance": zeroifnull("charged")
            - zeroifnull("discounts")
            - zeroifnull("paid"),
            "movements": lit(1),
            "last_movement_at": col("moved_at"),
        }
    )
    amount_aggs = dict.fromkeys(["charged", "discounts", "paid", "balance"], money_sum)
    upsert_aggregates(
        tx,
        PROJECTED_BALANCES,
        deltas,
        "customer_id",
        **amount_aggs,
        movements=F.sum,
        last_movement_at=F.max
    )


def _get_delivery_events(messages: DataFrame) -> DataFrame:
    return valid_events(messages, "OrderStatusChanged").where(
        col("new_status") == "Delivered"
    )
