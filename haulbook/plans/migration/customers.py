"""Migrate customers to the new schema, which replaces type codes with names and drops the cached balance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    try_element_at,
    when,
)

from haulbook import codes
from haulbook.functions.columns import as_map
from haulbook.operators.scratch import materialize
from haulbook.plans.migration.copying import (
    MigrationError,
    copy_tables,
    fit,
    quarantine_table_name,
    with_rejection_reason,
    filter_invalid_rows,
)
from haulbook.plans.runs import JobResult, Tally, record_checkpoint
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

CUSTOMERS = "customers"
SYNC_ACTIONS = ["rejected", "inserted", "updated", "unchanged"]


def copy_customers(
    source: Tables, target: Warehouse, *, dry_run: bool = False
) -> DataFrame:
    """Copy customers missing from the target. Rows with an unknown type are quarantined, not defaulted."""
    with target.transaction() as tx:
        return copy_tables(tx, {CUSTOMERS: _convert_customers(source)}, dry_run)


def sync_customers(source: Tables, target: Warehouse) -> JobResult:
    """At cutover, upsert the customers created or changed since the initial copy."""
    source_df = _convert_customers(source)
    with target.transaction() as tx:
        target_df = tx[CUSTOMERS] if CUSTOMERS in tx else fit(source_df).limit(0)
        actions = materialize(_classify_sync_actions(source_df, target_df))
        needs_upsert = col("action").isin("inserted", "updated")
        tx.upsert(
            CUSTOMERS,
            fit(source_df).join(
                actions.where(needs_upsert), "customer_id", "left_semi"
            ),
        )
        tx.replace(quarantine_table_name(CUSTOMERS), filter_invalid_rows(source_df))

        counts = dict.fromkeys(SYNC_ACTIONS, 0) | dict(
            actions.groupBy("action").count().collect()
        )
        metrics = Tally(
            rows_affected=counts["inserted"] + counts["updated"],
            errors=counts["rejected"],
            counts=counts,
        )
        record_checkpoint(tx, "sync_customers", tx.started_at.date(), metrics)
        if (
            not _classify_sync_actions(source_df, tx[CUSTOMERS])
            .where(needs_upsert)
            .isEmpty()
        ):
            raise MigrationError(
                "the customers still differ from the source after merging"
            )
    return JobResult(actions, metrics)


def _convert_customers(source: Tables) -> DataFrame:
    type_name = try_element_at(as_map(codes.CUSTOMER_TYPES), "customer_type")
    customers = with_rejection_reason(
        source["freight_customers"], when(type_name.isNull(), "unknown_type")
    )
    return customers.withColumn(
        "customer_type", coalesce(type_name, "customer_type")
    ).drop("current_balance")


def _classify_sync_actions(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    record = struct(*target_df.columns)
    action = (
        when(isnotnull("reason"), "rejected")
        .when(isnull("stored"), "inserted")
        .when(record != col("stored"), "updated")
        .otherwise("unchanged")
    )
    joined_df = source_df.join(
        target_df.select("customer_id", record.alias("stored")), "customer_id", "left"
    )
    return joined_df.select("customer_id", action.alias("action"))
