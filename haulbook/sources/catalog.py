"""Read tables from the Spark catalog and publish a reporting copy bucketed by join key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.threads import run_concurrently
from haulbook.session import apply_tuning
from haulbook.sources.snapshot import Tables

# Reporting tables, each mapped to its most common join or grouping key.
BUCKET_KEYS = {
    "freight_customers": "customer_id",
    "freight_orders": "order_id",
    "order_items": "order_id",
    "drivers": "driver_id",
    "vehicles": "vehicle_id",
    "shipments": "order_id",
    "invoices": "order_id",
    "payments": "invoice_id",
}
UNBUCKETED_TABLES = ["pricing_rules", "audit_log", "system_settings"]


class Catalog:
    """Access to the tables of one database in the session catalog, regardless of storage format."""

    def __init__(self, spark: SparkSession, database: str):
        apply_tuning(spark)
        self.spark = spark
        self.database = database

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def publish_reporting_copy(
    tables: Tables, *, database: str, folder: str, buckets: int
) -> None:
    """Copy the tables into a new database, bucketed so that reports can join on `order_id` without a shuffle.

    The shuffle runs once here instead of in every report. Choose `buckets` so that one bucket of the largest
    table fits in a task. Buckets cannot be split, so this is unsuitable for data heavily skewed toward one order.
    """
    spark = tables["freight_orders"].sparkSession
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
        {"name": database, "folder": folder},
    )

    def publish_table(name: str) -> None:
        df, key = tables[name], BUCKET_KEYS.get(name)
        # Repartition to one task per bucket so that each bucket is written as a single sorted file.
        writer = (
            df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            if key
            else df.write
        )
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    run_concurrently(
        spark,
        (
            partial(publish_table, name)
            for name in [*BUCKET_KEYS, *UNBUCKETED_TABLES]
            if name in tables
        ),
    )
