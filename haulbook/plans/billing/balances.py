"""Outstanding customer balances and their cached values in the customer table.

Cached balances may be stale, so they cannot be updated incrementally. The first job that changes an invoice
aggregates all invoices into the `open_balances` table; later jobs apply only their deltas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, zeroifnull

from haulbook import codes
from haulbook.functions.money import to_money, money_sum
from haulbook.operators.joins import semi_join
from haulbook.operators.scratch import materialize
from haulbook.plans.totals import upsert_aggregates
from haulbook.sources.warehouse import Transaction, Warehouse

OPEN_BALANCES = "open_balances"


def is_open() -> Column:
    return ~col("status").isin(codes.CLOSED_INVOICE_STATUSES)


def balance_due() -> Column:
    return to_money(col("total_amount") - col("paid_amount"))


def open_amount() -> Column:
    """Return an invoice's contribution to the customer balance: the balance due if open, otherwise 0."""
    return when(is_open(), balance_due()).otherwise(0)


def compute_open_balances(invoices: DataFrame) -> DataFrame:
    """Compute the open balance and open invoice count for each customer with at least one invoice."""
    return invoices.groupBy("customer_id").agg(
        money_sum(balance_due(), where=is_open()).alias("open_balance"),
        count_if(is_open()).alias("open_invoices"),
    )


def compute_ledger_balances(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate invoices and payments per customer from the source rows, ignoring cached amounts."""
    received = payments.groupBy("invoice_id").agg(
        count("*").alias("payments"), F.sum("amount").alias("received")
    )
    outstanding = col("total_amount") - zeroifnull("received")
    per_customer = invoices.join(received, "invoice_id", "left").groupBy("customer_id")
    return per_customer.agg(
        count("*").alias("invoice_count"),
        money_sum("total_amount").alias("invoiced"),
        zeroifnull(F.sum("payments")).alias("payment_count"),
        money_sum("received").alias("paid"),
        money_sum(outstanding, where=col("status") != "Void").alias("balance"),
    )


def adjust_balances(tx: Transaction, changes: DataFrame) -> None:
    """Update balances after invoices are written. Each change has a `customer_id` and a delta in `owed_more`."""
    if OPEN_BALANCES in tx:
        deltas = changes.select("customer_id", col("owed_more").alias("open_balance"))
        _update_cached_balances(
            tx,
            upsert_aggregates(
                tx, OPEN_BALANCES, deltas, "customer_id", open_balance=money_sum
            ),
        )
    else:
        _update_cached_balances(
            tx, semi_join(_rebuild_open_balances(tx), changes, "customer_id")
        )


def update_invoices(tx: Transaction, changes: DataFrame) -> None:
    """Update invoice columns and adjust customer balances. `changes` must be unique on `invoice_id`."""
    new = changes.select("invoice_id", struct("*").alias("new"))
    joined = (
        tx.near(changes, "invoice_id")["invoices"]
        .join(new, "invoice_id")
        .withColumn("owed_before", open_amount())
    )
    updated = materialize(
        joined.withColumns({name: col("new")[name] for name in changes.columns}).drop(
            "new"
        )
    )
    tx.upsert("invoices", updated)
    adjust_balances(
        tx, updated.withColumn("owed_more", open_amount() - col("owed_before"))
    )


def refresh_balances_after_load(tx: Transaction) -> None:
    """Rebuild the `open_balances` table, if it exists, after a bulk load of invoices."""
    if OPEN_BALANCES in tx and "invoices" in tx.written_tables:
        _rebuild_open_balances(tx)


def refresh_balances(
    store: Warehouse, changed_invoices: DataFrame | None = None
) -> DataFrame:
    """Recompute cached balances for all customers with invoices, or only those in `changed_invoices` if given."""
    with store.transaction() as tx:
        if changed_invoices is None:
            balances = materialize(compute_open_balances(tx["invoices"]))
            tx.replace(OPEN_BALANCES, balances.drop("open_invoices"))
        else:
            # Aggregate before the join to shuffle one row per customer rather than one per invoice.
            invoices = tx.near(changed_invoices, "customer_id")["invoices"]
            balances = materialize(
                semi_join(
                    compute_open_balances(invoices), changed_invoices, "customer_id"
                )
            )
            if OPEN_BALANCES in tx:
                tx.upsert(OPEN_BALANCES, balances)
        _update_cached_balances(tx, balances)
    return balances


def _rebuild_open_balances(tx: Transaction) -> DataFrame:
    return tx.replace(
        OPEN_BALANCES, compute_open_balances(tx["invoices"]).drop("open_invoices")
    ).rows()


def _update_cached_balances(tx: Transaction, balances: DataFrame) -> None:
    tx.update("freight_customers", balances, current_balance=col("new.open_balance"))
