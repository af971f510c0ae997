"""Predefined billing queries over a snapshot directory. Each job runs in its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulbook.plans.billing import balances, statements
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse


def customer_balance_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each customer's cached balance before and after recomputing it from open invoices."""
    store = Warehouse.scratch(spark, snapshot_dir)
    before = store["freight_customers"].select(
        "customer_id", col("current_balance").alias("old_balance")
    )
    refreshed = balances.refresh_balances(store)
    after = before.join(store["freight_customers"], "customer_id").join(
        refreshed, "customer_id", "left"
    )
    return after.select(
        "customer_id", "old_balance", "current_balance", "open_invoices"
    ).fillna({"open_invoices": 0})


def monthly_statements(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return statement lines with running balances for all customers and months."""
    return statements.issue_statements(Warehouse.scratch(spark, snapshot_dir))


def monthly_statement_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return statement headers and totals for all customers and months."""
    return statements.statement_totals(Snapshot(spark, snapshot_dir))
