"""Invoicing and accounts receivable reports."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulbook.functions.clock import days_between, filter_between
from haulbook.functions.columns import filter_by_any, filter_by_all
from haulbook.functions.money import to_money, money_sum
from haulbook.operators.joins import lookup_join
from haulbook.operators.numbering import with_position
from haulbook.operators.ordered import OrderedGroups, total
from haulbook.operators.scratch import materialize
from haulbook.plans.billing.balances import balance_due, is_open
from haulbook.plans.reports.shipments import is_delivered
from haulbook.sources.snapshot import Tables


def invoice_parts(
    tables: Tables, *, invoice_id: int | None = None, order_id: int | None = None
) -> dict[str, DataFrame]:
    """Return invoice details as two flat DataFrames, keyed `header` and `payments`."""
    invoices = filter_by_any(
        tables["invoices"], invoice_id=invoice_id, order_id=order_id
    )
    address_cols = [
        "company_name",
        "contact_name",
        "address",
        "city",
        "state",
        "zip_code",
    ]
    customers = tables["freight_customers"].select(
        "customer_id", *address_cols, col("email").alias("customer_email")
    )
    orders = tables["freight_orders"].select(
        "order_id",
        col("pickup_city").alias("origin_city"),
        col("delivery_city").alias("dest_city"),
        "total_weight",
        col("status").alias("order_status"),
    )
    enriched = invoices.join(customers, "customer_id").join(orders, "order_id")
    header = enriched.select(
        *invoices.columns, *customers.columns[1:], *orders.columns[1:]
    )
    return {
        "header": header,
        "payments": tables["payments"].join(invoices, "invoice_id", "left_semi"),
    }


def invoice_records(
    tables: Tables, *, invoice_id: int | None = None, order_id: int | None = None
) -> DataFrame:
    """Return one row per invoice with nested payments. Use `invoice_parts` for invoices too large for one row."""
    parts = invoice_parts(tables, invoice_id=invoice_id, order_id=order_id)
    payment = struct(
        "payment_id", "payment_date", "amount", "payment_method", "reference_number"
    )
    sorted_payments = sort_array(
        collect_list(struct("payment_date", payment.alias("payment")))
    )
    payment_lists = (
        parts["payments"]
        .groupBy("invoice_id")
        .agg(sorted_payments["payment"].alias("payment_list"))
    )
    records = (
        parts["header"]
        .drop("notes", "created_by", "sent_date")
        .join(payment_lists, "invoice_id", "left")
    )
    return records.withColumn("payment_list", coalesce("payment_list", array()))


def collections_list(
    tables: Tables,
    *,
    today: date,
    customer_id: int | None = None,
    status: str | None = None,
    overdue_only: bool = False,
    min_amount: Decimal | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return open invoices with contact details, ranked by days overdue and then balance due, both descending."""
    invoices = filter_by_all(
        tables["invoices"], customer_id=customer_id, status=status
    ).where(is_open())
    invoices = filter_between(invoices, "invoice_date", start, end)
    outstanding = invoices.join(tables["freight_customers"], "customer_id").select(
        "invoice_id",
        "customer_id",
        "company_name",
        "contact_name",
        "phone",
        "email",
        "order_id",
        "invoice_date",
        "due_date",
        "total_amount",
        "paid_amount",
        balance_due().alias("balance_due"),
        "status",
        days_between("due_date", lit(today)).alias("days_overdue"),
        "customer_type",
        "sales_rep_name",
    )
    if overdue_only:
        outstanding = outstanding.where(col("days_overdue") > 0)
    if min_amount is not None:
        outstanding = outstanding.where(col("balance_due") >= min_amount)
    ranked = with_position(
        outstanding,
        [desc_nulls_last("days_overdue"), desc("balance_due"), "invoice_id"],
    )
    return ranked.select("invoice_id", "position", *outstanding.columns[1:])


def aging(tables: Tables, *, today: date) -> DataFrame:
    """Sum each customer's balance due by aging bucket and flag customers over their credit limit."""
    days_overdue = zeroifnull(days_between("due_date", lit(today)))
    buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
    }
    by_customer = tables["invoices"].where(is_open()).groupBy("customer_id")
    balances = by_customer.agg(
        count("*").alias("open_invoices"),
        *(
            money_sum(balance_due(), condition).alias(name)
            for name, condition in buckets.items()
        ),
        money_sum(balance_due()).alias("total_due"),
    )
    over_limit = col("total_due") > col("credit_limit")
    return balances.join(tables["freight_customers"], "customer_id").select(
        *balances.columns, over_limit.alias("over_limit")
    )


def payment_mismatches(tables: Tables) -> DataFrame:
    """Return invoices whose paid amount differs from the sum of their payments, which causes balance drift."""
    by_invoice = tables["payments"].groupBy("invoice_id")
    payment_totals = by_invoice.agg(
        count("*").alias("payments"), money_sum("amount").alias("received")
    )
    joined = (
        tables["invoices"]
        .join(payment_totals, "invoice_id", "left")
        .fillna(0, ["payments", "received"])
    )
    difference = to_money(col("paid_amount") - col("received"))
    return joined.where(difference != 0).select(
        "invoice_id",
        "customer_id",
        "status",
        "paid_amount",
        "payments",
        "received",
        difference.alias("difference"),
    )


def order_to_cash(tables: Tables) -> DataFrame:
    """Return the order-to-cash cycle of each order: booking, delivery, invoicing and settlement."""
    by_order = tables["shipments"].groupBy("order_id")
    first_delivery = F.min(when(is_delivered(), col("actual_delivery_time")))
    attempts = by_order.agg(
        count("*").alias("attempts"), first_delivery.alias("delivered_at")
    )
    invoices = tables["invoices"].where(col("status") != "Void")
    billing = invoices.groupBy("order_id").agg(
        F.min("invoice_date").alias("invoiced_at"),
        money_sum("total_amount").alias("billed"),
    )
    order_milestones = (
        tables["freight_orders"]
        .join(attempts, "order_id", "left")
        .join(billing, "order_id", "left")
        .join(
            _compute_settlements(tables["payments"], invoices, billing),
            "order_id",
            "left",
        )
    )
    return order_milestones.select(
        "order_id",
        "customer_id",
        "order_date",
        zeroifnull("attempts").alias("attempts"),
        "delivered_at",
        "invoiced_at",
        to_money(zeroifnull("billed")).alias("billed"),
        to_money(zeroifnull("collected")).alias("collected"),
        "settled_at",
        days_between("order_date", "settled_at").alias("days_to_cash"),
    )


def _compute_settlements(
    payments: DataFrame, invoices: DataFrame, billing: DataFrame
) -> DataFrame:
    """Compute each order's collected amount and the time its running total first reached the billed amount.

    Payments with the same timestamp are summed first, so an immediately reversed payment does not settle an order.
    """
    order_payments = payments.join(
        invoices.select("invoice_id", "order_id"), "invoice_id"
    )
    net_payments = order_payments.groupBy("order_id", "payment_date").agg(
        F.sum("amount").alias("amount")
    )
    payment_groups = OrderedGroups.of(
        materialize(net_payments), ["order_id"], ["payment_date"]
    )
    running_totals = lookup_join(
        payment_groups.scan(collected_so_far=total("amount")).rows, billing, "order_id"
    )
    settled_at = F.min(
        when(col("collected_so_far") >= col("billed"), col("payment_date"))
    )
    return running_totals.groupBy("order_id").agg(
        money_sum("amount").alias("collected"), settled_at.alias("settled_at")
    )
