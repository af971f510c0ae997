"""Predefined training runs over a snapshot folder. Each stores its model in a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.plans.forecasts import jobs
from haulbook.sources.warehouse import Warehouse

TRAINING_CUTOFF = date(2025, 8, 1)


def transit_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual, baseline and predicted transit minutes for trips started on or after the cutoff."""
    return jobs.train_transit_times(
        Warehouse.scratch(spark, folder), cutoff=TRAINING_CUTOFF
    )


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted risk and actual outcome for shipments assigned on or after the cutoff."""
    return jobs.train_late_risk(
        Warehouse.scratch(spark, folder), cutoff=TRAINING_CUTOFF
    )
