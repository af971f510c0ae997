"""Predefined loads, migrations and cutover checks over a snapshot folder. Each writes to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from haulbook.operators.joins import union_by_name
from haulbook.operators.scratch import new_scratch_path
from haulbook.plans.migration import customers, cutover, loading, operations
from haulbook.plans.migration.copying import quarantine_table_name
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse


def snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of rows read, quarantined and loaded per table."""
    return loading.load_snapshot(Snapshot(spark, folder), Warehouse.scratch(spark))


def order_export_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders after a round trip through delimited text files."""
    export_path = new_scratch_path(spark, "export")
    exported_count = loading.export_table(
        Snapshot(spark, folder), table="freight_orders", folder=export_path
    )
    target = Warehouse.scratch(spark)
    return loading.import_table(
        target, table="freight_orders", folder=export_path, expected_rows=exported_count
    ).rows


def migrate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer migration twice and return the migrated customers."""
    source = Snapshot(spark, folder)
    target = Warehouse.scratch(spark)
    customers.copy_customers(source, target)
    customers.copy_customers(source, target)
    return target[customers.CUSTOMERS]


def migrate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order migration twice and return the migrated orders with their item counts and quantities."""
    source = Snapshot(spark, folder)
    target = Warehouse.scratch(spark)
    operations.copy_orders(source, target)
    operations.copy_orders(source, target)
    by_order = target["order_items"].groupBy("order_id")
    item_totals = by_order.agg(
        count("*").alias("item_count"), F.sum("quantity").alias("item_quantity")
    )
    orders = target["freight_orders"].select(
        "order_id", "customer_id", "order_date", "status", "total_cost"
    )
    return orders.join(item_totals, "order_id", "left").fillna(
        0, ["item_count", "item_quantity"]
    )


def migrate_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Run the billing migration twice and return the customer balances rebuilt in the target."""
    source = Snapshot(spark, folder)
    target = Warehouse.scratch(spark)
    operations.copy_billing(source, target)
    operations.copy_billing(source, target)
    return target[operations.CUSTOMER_BALANCES]


def migrate_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome (`migrated` or a rejection reason) for each driver, vehicle and non-terminal shipment."""
    target = Warehouse.scratch(spark)
    operations.copy_dispatch(Snapshot(spark, folder), target)
    return union_by_name(
        union_by_name(
            [target[f"{entity}s"], target[quarantine_table_name(f"{entity}s")]]
        ).select(
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("record_id"),
            "status",
            coalesce("reason", lit("migrated")).alias("outcome"),
        )
        for entity in ("driver", "vehicle", "shipment")
    )


def balance_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers whose ledger balance differs from their open invoice balance."""
    return cutover.reconcile_balances(Warehouse.scratch(spark, folder)).rows


def status_parallel_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count shipment events, and those with no matching audit log entry, per day and status."""
    store = Warehouse.scratch(spark, folder)
    cutover.compare_order_statuses(store)
    return store[cutover.DAILY_STATUS_UPDATES]


def report_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily shipment counts that differ between the shipments table and the events."""
    return cutover.compare_daily_reports(Warehouse.scratch(spark, folder)).rows
