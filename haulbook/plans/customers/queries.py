"""Predefined customer queries over a snapshot folder. Each job runs in its own temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.plans.customers import directory
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record for each customer referenced by a pending write request."""
    snapshot = Snapshot(spark, folder)
    return directory.look_up_customers(snapshot, snapshot["write_requests"])


def customer_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return active customers matching the search term 'mill', ranked by company name."""
    return directory.search_customers(Snapshot(spark, folder), term="mill", active=True)


def customer_picklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order entry picklist of active customers."""
    return directory.picklist(Snapshot(spark, folder))


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each account to its group of likely duplicates."""
    return directory.duplicate_groups(Snapshot(spark, folder))
