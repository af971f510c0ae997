"""Synchronize driver and vehicle records with their shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, isnull, lit, when

from haulbook import codes
from haulbook.functions.columns import ColumnOrName, is_true
from haulbook.functions.text import format_template
from haulbook.plans.requests import last_non_null_by_arrival
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Transaction

# (table name, key column, mileage column) for each fleet table.
FLEET_TABLES = [
    ("drivers", "driver_id", "total_miles_driven"),
    ("vehicles", "vehicle_id", "current_mileage"),
]


def driver_name() -> Column:
    return format_template("{first_name} {last_name}").alias("driver_name")


def get_drivers_with_names(tables: Tables, *extra_cols: ColumnOrName) -> DataFrame:
    """Return each `driver_id` with the `driver_name` used in reports, plus any `extra_cols`."""
    return tables["drivers"].select("driver_id", driver_name(), *extra_cols)


def active_shipments(tables: Tables) -> DataFrame:
    return tables["shipments"].where(col("status").isin(codes.ACTIVE_SHIPMENT_STATUSES))


def can_be_assigned() -> Column:
    """Return a predicate matching drivers who are available and still employed."""
    return (col("status") == "Available") & isnull("terminated_date")


def release_drivers_and_vehicles(tx: Transaction, shipments: DataFrame) -> None:
    """Mark the shipments' drivers and vehicles as available, regardless of their current status."""
    for table, key, _ in FLEET_TABLES:
        tx.update(table, shipments.select(key).distinct(), status=lit("Available"))


def accrue_miles(tx: Transaction, reports: DataFrame, should_release: Column) -> None:
    """Add the reports' positive `miles_logged` to driver and vehicle mileage.

    A driver or vehicle is also marked as available if `should_release` is true for any of its reports.
    """
    miles = F.sum(greatest("miles_logged", lit(0)))
    status = when(col("new.released"), "Available").otherwise(col("status"))
    for table, key, mileage_col in FLEET_TABLES:
        usage = reports.groupBy(key).agg(
            miles.alias("miles"), bool_or(should_release).alias("released")
        )
        tx.update(
            table,
            usage,
            status=status,
            **{mileage_col: col(mileage_col) + col("new.miles")}
        )


def has_position() -> Column:
    return isnotnull("lat") & isnotnull("lng")


def validate_location_reports(tables: Tables, reports: DataFrame) -> DataFrame:
    """Add a validation `outcome` to each location report. Coordinates are checked for nulls, not for valid ranges."""
    known_drivers = tables["drivers"].select("driver_id", lit(True).alias("known"))
    outcome = (
        when(isnull("known"), "driver_not_found")
        .when(~has_position(), "no_position")
        .otherwise("stored")
    )
    return reports.join(known_drivers, "driver_id", "left").select(
        *reports.columns, outcome.alias("outcome")
    )


def store_positions(
    tx: Transaction, reports: DataFrame, force_update: Column | bool = False
) -> None:
    """Update each driver's position from the latest report that has both coordinates.

    A newer stored position is kept unless `force_update` is true for any of the driver's complete reports.
    """
    per_driver = reports.where(has_position()).groupBy("driver_id")
    positions = per_driver.agg(
        last_non_null_by_arrival("lat").alias("last_known_lat"),
        last_non_null_by_arrival("lng").alias("last_known_lng"),
        F.max("requested_at").alias("last_location_update"),
        bool_or(lit(force_update)).alias("overrides"),
    )
    is_stale = is_true(col("new.last_location_update") < col("last_location_update"))
    tx.update("drivers", positions, only_if=col("new.overrides") | ~is_stale)
