"""Monthly account statements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last_day, lit

from haulbook.functions.clock import in_month, trunc_to_month
from haulbook.functions.columns import matches_filters, filter_by_all
from haulbook.functions.money import to_money, money_sum
from haulbook.functions.text import format_template
from haulbook.operators.ordered import OrderedGroups, running_row_number, total
from haulbook.operators.scratch import materialize
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

STATEMENT_LINES = "statement_lines"


def statement_lines(
    tables: Tables, *, month: date | None = None, customer_id: int | None = None
) -> DataFrame:
    """Return invoices and payments, numbered chronologically, with a per-customer running balance that resets monthly.

    `month` may be any date in the target month. If omitted, all months are returned.
    """
    lines = filter_by_all(
        _invoice_lines(tables).unionByName(_payment_lines(tables)),
        customer_id=customer_id,
    )
    if month is not None:
        lines = lines.where(in_month("tx_date", month))
    statements = OrderedGroups.of(
        materialize(lines.withColumn("statement_month", trunc_to_month("tx_date"))),
        by=["customer_id", "statement_month"],
        order=["tx_date", "tx_type", "tx_id"],
    )
    return statements.scan(
        line_no=running_row_number(), balance=total(col("charge") - col("payment"))
    ).rows.select(
        "reference",
        "customer_id",
        "statement_month",
        "line_no",
        "tx_date",
        "tx_type",
        "description",
        "charge",
        "payment",
        to_money("balance").alias("balance"),
    )


def statement_totals(
    tables: Tables, *, month: date | None = None, customer_id: int | None = None
) -> DataFrame:
    """Return the header fields and totals of each statement, including its closing and maximum balance."""
    lines = statement_lines(tables, month=month, customer_id=customer_id)
    totals = lines.groupBy("customer_id", "statement_month").agg(
        money_sum("charge").alias("total_charges"),
        money_sum("payment").alias("total_payments"),
        F.max("balance").alias("max_balance"),
    )
    return totals.join(tables["freight_customers"], "customer_id").select(
        "customer_id",
        "statement_month",
        last_day("statement_month").alias("statement_to"),
        "company_name",
        "contact_name",
        format_template("{address}, {city}, {state} {zip_code}").alias(
            "billing_address"
        ),
        "customer_type",
        "credit_limit",
        "current_balance",
        "total_charges",
        "total_payments",
        to_money(col("total_charges") - col("total_payments")).alias("closing_balance"),
        "max_balance",
    )


def issue_statements(
    store: Warehouse, *, month: date | None = None, customer_id: int | None = None
) -> DataFrame:
    """Write the statement lines, overwriting only the rows that match the month and customer filters."""
    with store.transaction() as tx:
        lines = statement_lines(tx, month=month, customer_id=customer_id)
        if month is None and customer_id is None:
            return tx.replace(STATEMENT_LINES, lines).rows()
        overwrite_condition = matches_filters(
            statement_month=month and month.replace(day=1), customer_id=customer_id
        )
        return tx.replace_where(STATEMENT_LINES, overwrite_condition, lines).rows()


def _invoice_lines(tables: Tables) -> DataFrame:
    routes = tables["freight_orders"].select("order_id", "pickup_city", "delivery_city")
    invoices = tables["invoices"].join(routes, "order_id")
    return invoices.select(
        format_template("INV-{invoice_id}").alias("reference"),
        "customer_id",
        col("invoice_date").alias("tx_date"),
        lit("Invoice").alias("tx_type"),
        col("invoice_id").alias("tx_id"),
        format_template("Delivery: {pickup_city} to {delivery_city}").alias(
            "description"
        ),
        col("total_amount").alias("charge"),
        to_money(0).alias("payment"),
    )


def _payment_lines(tables: Tables) -> DataFrame:
    payments = tables["payments"].join(
        tables["invoices"].select("invoice_id", "customer_id"), "invoice_id"
    )
    return payments.select(
        format_template("PMT-{payment_id}").alias("reference"),
        "customer_id",
        col("payment_date").alias("tx_date"),
        lit("Payment").alias("tx_type"),
        col("payment_id").alias("tx_id"),
        coalesce(
            format_template("{payment_method}: {reference_number}"), "payment_method"
        ).alias("description"),
        to_money(0).alias("charge"),
        col("amount").alias("payment"),
    )
