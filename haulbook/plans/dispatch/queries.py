"""Predefined dispatch queries over a snapshot folder. Each runs in its own temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulbook.operators.joins import union_by_name
from haulbook.plans.dispatch.fleet import FLEET_TABLES
from haulbook.plans.requests import last_non_null_by_arrival
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse


def _get_fleet_mileage(tables: Tables) -> DataFrame:
    return union_by_name(
        tables[table].select(
            lit(key.removesuffix("_id")).alias("resource"),
            col(key).alias("resource_id"),
            col(mileage_col).alias("total_miles"),
            "status",
        )
        for table, key, mileage_col in FLEET_TABLES
    )
