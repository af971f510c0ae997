"""Data quality checks for known integrity issues in the operational tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from haulbook.functions.clock import days_between
from haulbook.operators.joins import union_by_name
from haulbook.plans.nightly.housekeeping import find_orphan_items
from haulbook.plans.reports.shipments import is_delivered
from haulbook.plans.runs import JobResult, Tally, create_single_row_df
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

QUALITY_FINDINGS = "quality_findings"
QUALITY_COUNTS = "quality_counts"


def duplicate_invoice(tables: Tables) -> DataFrame:
    invoice_counts = (
        tables["invoices"].where(col("status") != "Void").groupBy("order_id").count()
    )
    return invoice_counts.where(col("count") > 1)


def null_cost(tables: Tables) -> DataFrame:
    return (
        tables["freight_orders"].where(isnull("total_cost")).select("order_id", lit(1))
    )


def orphan_item(tables: Tables) -> DataFrame:
    return find_orphan_items(tables).select("item_id", lit(1))


def government_on_regular_rates(tables: Tables) -> DataFrame:
    government_customers = tables["freight_customers"].where(
        col("customer_type") == "G"
    )
    return (
        tables["freight_orders"]
        .groupBy("customer_id")
        .count()
        .join(government_customers, "customer_id", "left_semi")
    )


def expired_license_delivery(tables: Tables) -> DataFrame:
    licenses = tables["drivers"].select("driver_id", "license_expiry_date")
    deliveries = tables["shipments"].where(is_delivered()).join(licenses, "driver_id")
    return (
        deliveries.where(days_between("license_expiry_date", "assigned_date") > 0)
        .groupBy("driver_id")
        .count()
    )


def stale_vehicle_driver(tables: Tables) -> DataFrame:
    assigned_vehicles = (
        tables["vehicles"]
        .select("vehicle_id", col("assigned_driver_id").alias("driver_id"))
        .dropna()
    )
    employed_drivers = tables["drivers"].where(col("status") != "Terminated")
    return assigned_vehicles.join(employed_drivers, "driver_id", "left_anti").select(
        "vehicle_id", lit(1)
    )


# Each check returns the ids of the failing records and the number of findings per record.
CHECKS: list[Callable[[Tables], DataFrame]] = [
    duplicate_invoice,
    null_cost,
    orphan_item,
    government_on_regular_rates,
    expired_license_delivery,
    stale_vehicle_driver,
]


def check_quality(store: Warehouse) -> JobResult:
    """Run all checks and write their findings and failing record counts. Source data is not modified."""
    with store.transaction() as tx:
        check_results = (check(tx).select(lit(check.__name__), "*") for check in CHECKS)
        findings = union_by_name(
            df.toDF("check_name", "record_id", "findings") for df in check_results
        )
        findings = tx.replace(
            QUALITY_FINDINGS, findings, ["check_name", "record_id"]
        ).rows()
        counts = {check.__name__: 0 for check in CHECKS} | dict(
            findings.groupBy("check_name").count().collect()
        )
        tx.replace(
            QUALITY_COUNTS,
            union_by_name(
                create_single_row_df(tx.spark, check_name=name, records=n)
                for name, n in counts.items()
            ),
        )
    return JobResult(findings, Tally(rows_affected=sum(counts.values()), counts=counts))
