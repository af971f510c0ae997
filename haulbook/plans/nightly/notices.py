"""Write nightly notices and summaries for the operations team to tables. Delivery is handled downstream."""

import logging
import re
from datetime import date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from haulbook.functions.clock import on_date
from haulbook.functions.columns import ColumnOrName
from haulbook.functions.money import to_money, money_sum
from haulbook.operators.joins import union_by_name
from haulbook.operators.scratch import materialize
from haulbook.operators.threads import run_concurrently
from haulbook.plans.billing.balances import balance_due, is_open
from haulbook.plans.nightly.steps import is_past_due, is_stale
from haulbook.plans.orders.views import STALE_AFTER_HOURS, pending_orders
from haulbook.plans.runs import (
    JobResult,
    Tally,
    create_single_row_df,
    record_checkpoint,
)
from haulbook.sources.snapshot import Tables
from haulbook.sources.stored import MissingTable
from haulbook.sources.warehouse import Transaction, Warehouse

STALE_ORDER_NOTICES = "stale_order_notices"
OPERATIONS_SUMMARIES = "operations_summaries"

# Spark error conditions for files that are missing, corrupt or do not match the declared schema.
_READ_FAILURE = re.compile(r"\[(PATH_NOT_FOUND|FAILED_READ_FILE)")

log = logging.getLogger(__name__)


def notify_stale_orders(
    store: Warehouse, *, as_of: datetime, after_hours: int = STALE_AFTER_HOURS
) -> JobResult:
    """Record a notice for each order pending longer than `after_hours`, at most once per order and date."""
    with store.transaction() as tx:
        stale_orders = pending_orders(tx, as_of).where(
            col("hours_pending") > after_hours
        )
        candidate_notices = stale_orders.join(
            tx["freight_customers"], "customer_id"
        ).select(
            "order_id",
            lit(as_of.date()).alias("notice_date"),
            "customer_id",
            "company_name",
            "hours_pending",
        )
        write = tx.append_unseen(
            STALE_ORDER_NOTICES, candidate_notices, ["order_id", "notice_date"]
        )
        counts = {"found": candidate_notices.count()}
        new_notices = write.rows()
        metrics = Tally(rows_affected=new_notices.count(), counts=counts)
        record_checkpoint(tx, "notify_stale_orders", as_of.date(), metrics)
    return JobResult(new_notices, metrics)


def summarize_operations(store: Warehouse, *, run_date: date) -> DataFrame:
    """Write the daily billing, order and driver metrics. An unreadable table is reported as 'unavailable'."""
    with store.transaction() as tx:
        sections = run_concurrently(
            tx.spark,
            (
                partial(_build_summary_section, tx, table, run_date)
                for table in _SUMMARY_BUILDERS
            ),
        )
        summary = union_by_name(sections).withColumn("run_date", lit(run_date))
        key_columns = ["run_date", "section", "metric"]
        return tx.replace_where(
            OPERATIONS_SUMMARIES, col("run_date") == run_date, summary, key_columns
        ).rows()


def _build_summary_section(tx: Transaction, table: str, run_date: date) -> DataFrame:
    try:
        return materialize(_SUMMARY_BUILDERS[table](tx, run_date))
    except (MissingTable, PySparkException, Py4JJavaError) as error:
        if not (isinstance(error, MissingTable) or _READ_FAILURE.search(str(error))):
            raise
        log.exception(
            "the summary of %s leaves out %s, which cannot be read", run_date, table
        )
        return create_single_row_df(
            tx.spark,
            section="unavailable",
            metric=table,
            row_count=0,
            amount=to_money(None),
        )


def _aggregate_metrics(
    df: DataFrame, section: str, **metrics: tuple[Column, ColumnOrName]
) -> DataFrame:
    """Return one row per metric with the count and total amount of the rows matching its condition."""

    def build_metric_struct(
        name: str, condition: Column, amount: ColumnOrName
    ) -> Column:
        count = count_if(condition).alias("row_count")
        total = money_sum(amount, condition).alias("amount")
        return struct(lit(name).alias("metric"), count, total)

    totals = df.agg(
        array(
            *(build_metric_struct(name, *metric) for name, metric in metrics.items())
        ).alias("figures")
    )
    return totals.select(lit(section).alias("section"), inline("figures"))


def _invoice_summary(tables: Tables, run_date: date) -> DataFrame:
    return _aggregate_metrics(
        tables["invoices"],
        "billing",
        invoiced_today=(
            on_date("invoice_date", run_date) & (col("status") != "Void"),
            "total_amount",
        ),
        past_due=(is_open() & is_past_due(run_date), balance_due()),
    )


def _payment_summary(tables: Tables, run_date: date) -> DataFrame:
    daily_payments = tables["payments"].where(on_date("payment_date", run_date))
    return _aggregate_metrics(
        daily_payments, "billing", paid_today=(lit(True), "amount")
    )


def _order_summary(tables: Tables, run_date: date) -> DataFrame:
    pending = tables["freight_orders"].where(col("status") == "Pending")
    return _aggregate_metrics(
        pending,
        "orders",
        pending=(lit(True), "total_cost"),
        stale=(is_stale(run_date), "total_cost"),
    )


def _driver_summary(tables: Tables, run_date: date) -> DataFrame:
    by_status = tables["drivers"].groupBy(
        lit("drivers").alias("section"), col("status").alias("metric")
    )
    return by_status.agg(
        F.count("*").alias("row_count"), to_money(None).alias("amount")
    )


_SUMMARY_BUILDERS = {
    "invoices": _invoice_summary,
    "payments": _payment_summary,
    "freight_orders": _order_summary,
    "drivers": _driver_summary,
}
