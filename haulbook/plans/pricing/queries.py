"""Predefined pricing queries over a snapshot folder. Each job runs in its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.plans.pricing import jobs, rates
from haulbook.presets import SNAPSHOT_TIME
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse


def order_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's price at the current rates and its cost after backfilling missing costs."""
    return jobs.price_orders(
        Warehouse.scratch(spark, folder), as_of=SNAPSHOT_TIME
    ).drop("cost_was_set")


def reprice_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice pending orders at the current rates and return their old and new costs."""
    return jobs.reprice_orders(
        Warehouse.scratch(spark, folder), as_of=SNAPSHOT_TIME
    ).rows


def price_shadow_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose stored cost differs from the rate card price as of the order date."""
    return jobs.compare_prices(Warehouse.scratch(spark, folder)).rows


def price_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's price components at the current rates."""
    return rates.explain_prices(Snapshot(spark, folder), as_of=SNAPSHOT_TIME)
