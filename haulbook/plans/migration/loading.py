"""Load operational tables into a warehouse from a Parquet snapshot or delimited text exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from haulbook import codes
from haulbook.functions.columns import require_one_of
from haulbook.operators.joins import union_by_name
from haulbook.operators.scratch import materialize
from haulbook.operators.threads import run_concurrently
from haulbook.plans.billing.balances import refresh_balances_after_load
from haulbook.plans.migration.copying import MigrationError, quarantine_table_name
from haulbook.plans.runs import JobResult, Tally
from haulbook.sources import schemas
from haulbook.sources.delimited import read_delimited, write_delimited
from haulbook.sources.snapshot import Snapshot, Tables
from haulbook.sources.warehouse import Transaction, Warehouse

LOAD_REPORT = "load_report"

# Tables to load, mapped to the parent tables their foreign keys reference.
PARENT_TABLES = {
    "freight_customers": [],
    "freight_orders": ["freight_customers"],
    "order_items": ["freight_orders"],
    "drivers": [],
    "vehicles": [],
    "shipments": ["freight_orders", "drivers", "vehicles"],
    "invoices": ["freight_customers", "freight_orders"],
    "payments": ["invoices"],
}

# Allowed values for each code column.
VALID_CODES = {
    "freight_customers": {"customer_type": list(codes.CUSTOMER_TYPES)},
    "freight_orders": {"status": codes.ORDER_STATUSES, "priority": codes.PRIORITIES},
    "drivers": {"status": codes.DRIVER_STATUSES},
    "vehicles": {"status": codes.VEHICLE_STATUSES},
    "shipments": {"status": codes.SHIPMENT_STATUSES},
    "invoices": {"status": codes.INVOICE_STATUSES},
}


def load_snapshot(source: Snapshot, target: Warehouse) -> DataFrame:
    """Overwrite the target tables from the snapshot, quarantining rows with invalid codes or foreign keys."""
    run_concurrently(
        source.spark, (partial(source.check_schema, name) for name in PARENT_TABLES)
    )
    invalid_dfs = run_concurrently(
        source.spark,
        (
            partial(materialize, _find_invalid_rows(source, name))
            for name in PARENT_TABLES
        ),
    )
    with target.transaction() as tx:
        for name, invalid_df in zip(PARENT_TABLES, invalid_dfs):
            key = schemas.id_column(name)
            tx.replace(quarantine_table_name(name), source[name].join(invalid_df, key))
            tx.replace(name, source[name].join(invalid_df, key, "left_anti"))
        refresh_balances_after_load(tx)
        return tx.replace(
            LOAD_REPORT,
            union_by_name(_summarize_load(source, tx, name) for name in PARENT_TABLES),
        ).rows()


def export_table(tables: Tables, *, table: str, folder: str) -> int:
    """Write a table to a new folder of delimited files and return its row count for import validation."""
    write_delimited(tables[table], folder)
    return tables[table].count()


def import_table(
    store: Warehouse, *, table: str, folder: str, expected_rows: int | None = None
) -> JobResult:
    """Overwrite a table from a delimited export, quarantining malformed lines.

    Raises `MigrationError` if `expected_rows` is given and differs from the imported row count.
    """
    require_one_of("table", table, schemas.DECLARED)
    parsed_df, malformed_df = read_delimited(
        store.spark, folder, schemas.DECLARED[table]
    )
    with store.transaction() as tx:
        imported = tx.replace(table, parsed_df)
        rejected = tx.replace(quarantine_table_name(table), malformed_df)
        refresh_balances_after_load(tx)
        metrics = Tally(
            rows_affected=imported.rows().count(), errors=rejected.rows().count()
        )
        if expected_rows not in (None, metrics.rows_affected):
            raise MigrationError(
                f"expected {expected_rows} rows of {table}; read {metrics.rows_affected} and {metrics.errors} bad lines"
            )
    return JobResult(imported.rows(), metrics)


def _find_invalid_rows(source: Tables, name: str) -> DataFrame:
    """Return the ID and `reason` of each invalid row. The joins only need the ID and code columns."""
    df = source[name]
    has_invalid_code = has_missing_parent = lit(False)
    for column, allowed_values in VALID_CODES.get(name, {}).items():
        has_invalid_code |= ~col(column).isin(allowed_values)
    for parent in PARENT_TABLES[name]:
        foreign_key = schemas.id_column(parent)
        df = df.join(
            source[parent].select(foreign_key, lit(True).alias(f"in_{parent}")),
            foreign_key,
            "left",
        )
        has_missing_parent |= isnull(f"in_{parent}")
    reason = when(has_invalid_code, "bad_code").when(
        has_missing_parent, "bad_reference"
    )
    return df.select(schemas.id_column(name), reason.alias("reason")).dropna()


def _summarize_load(source: Tables, tx: Transaction, name: str) -> DataFrame:
    count_exprs = (
        count_if(col("reason") == reason).alias(reason)
        for reason in ("bad_code", "bad_reference")
    )
    read_count, loaded_count = (
        df.agg(count("*")).scalar() for df in (source[name], tx[name])
    )
    rejection_counts = tx[quarantine_table_name(name)].agg(*count_exprs)
    return rejection_counts.select(
        lit(name).alias("table_name"),
        read_count.alias("rows_read"),
        "*",
        loaded_count.alias("rows_loaded"),
    )
