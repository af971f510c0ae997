"""Migrate rates, orders, billing and dispatch data to separate stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from haulbook import codes
from haulbook.functions.clock import as_date
from haulbook.functions.money import money_sum
from haulbook.functions.text import is_blank
from haulbook.plans.billing.balances import compute_ledger_balances
from haulbook.plans.migration.copying import (
    MigrationError,
    copy_tables,
    fit,
    with_rejection_reason,
)
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

CUSTOMER_BALANCES = "customer_balances"


def copy_rates(
    source: Tables, target: Warehouse, *, dry_run: bool = False
) -> DataFrame:
    """Copy all pricing rules. Expired rules are kept because historical orders are validated against them."""
    with target.transaction() as tx:
        return copy_tables(
            tx,
            {"pricing_rules": with_rejection_reason(source["pricing_rules"])},
            dry_run,
        )


def copy_orders(
    source: Tables, target: Warehouse, *, dry_run: bool = False
) -> DataFrame:
    """Copy open orders and their items, quarantining orphaned items and orders with an unknown status."""
    orders = source["freight_orders"]
    non_terminal_orders = orders.where(~col("status").isin(codes.TERMINAL_STATUSES))
    parent_orders = orders.select(
        "order_id", col("status").isin(codes.OPEN_ORDER_STATUSES).alias("order_moves")
    )
    items = (
        source["order_items"]
        .join(parent_orders, "order_id", "left")
        .where(coalesce("order_moves", lit(True)))
    )
    items = with_rejection_reason(items, when(isnull("order_moves"), "missing_order"))
    tables = {
        "freight_orders": with_rejection_reason(
            non_terminal_orders, _check_status(codes.OPEN_ORDER_STATUSES)
        ),
        "order_items": items.select(*source["order_items"].columns, "reason"),
    }
    with target.transaction() as tx:
        return copy_tables(tx, tables, dry_run)


def copy_billing(
    source: Tables, target: Warehouse, *, dry_run: bool = False
) -> DataFrame:
    """Copy invoices and payments, rebuild customer balances from them and verify the totals."""
    invoices = source["invoices"]
    payments = _check_foreign_keys(source["payments"], invoices.select("invoice_id"))
    with target.transaction() as tx:
        log_df = copy_tables(
            tx,
            {"invoices": with_rejection_reason(invoices), "payments": payments},
            dry_run,
        )
        if not dry_run:
            tx.replace(
                "orders_invoiced_twice", _find_duplicate_keys(invoices, "order_id")
            )
            payments_with_reference = source["payments"].where(
                ~is_blank("reference_number")
            )
            tx.replace(
                "repeated_payment_references",
                _find_duplicate_keys(payments_with_reference, "reference_number"),
            )
            balances = tx.replace(
                CUSTOMER_BALANCES,
                compute_ledger_balances(tx["invoices"], tx["payments"]),
            )
            _verify_totals(invoices, fit(payments), balances.rows())
    return log_df


def validate_dispatch_tables(source: Tables) -> dict[str, DataFrame]:
    """Validate drivers, vehicles and non-terminal shipments against the stricter dispatch schema."""
    rejection_reason = _check_status(codes.DRIVER_STATUSES).when(
        isnull("license_expiry_date"), "no_license_expiry"
    )
    drivers = with_rejection_reason(source["drivers"], rejection_reason).withColumn(
        "license_expiry_date", as_date("license_expiry_date")
    )
    vehicles = with_rejection_reason(
        source["vehicles"], _check_status(codes.VEHICLE_STATUSES)
    )
    non_terminal_shipments = source["shipments"].where(
        ~col("status").isin(codes.TERMINAL_STATUSES)
    )
    shipments = _check_foreign_keys(
        non_terminal_shipments,
        fit(drivers).select("driver_id"),
        fit(vehicles).select("vehicle_id"),
    )
    shipments = with_rejection_reason(
        shipments,
        _check_status(codes.ACTIVE_SHIPMENT_STATUSES).otherwise(col("reason")),
    )
    return {"drivers": drivers, "vehicles": vehicles, "shipments": shipments}


def copy_dispatch(
    source: Tables, target: Warehouse, *, dry_run: bool = False
) -> DataFrame:
    """Copy drivers, vehicles and non-terminal shipments, quarantining rows that violate the stricter schema."""
    with target.transaction() as tx:
        return copy_tables(tx, validate_dispatch_tables(source), dry_run)


def _check_status(allowed_statuses: list[str]) -> Column:
    return when(~col("status").isin(allowed_statuses), "bad_status")


def _check_foreign_keys(df: DataFrame, *parent_key_dfs: DataFrame) -> DataFrame:
    """Set `reason` to `missing_parent` on rows whose foreign key has no match in the parent table."""
    joined_df = with_rejection_reason(df)
    for parent_keys in parent_key_dfs:
        joined_df = joined_df.join(
            parent_keys.withColumn("found", lit(True)), parent_keys.columns, "left"
        )
        joined_df = with_rejection_reason(
            joined_df, when(isnull("found"), "missing_parent").otherwise(col("reason"))
        ).drop("found")
    return joined_df.select(*df.columns, "reason")


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )


def _verify_totals(
    invoices: DataFrame, payments: DataFrame, balances: DataFrame
) -> None:
    expected = (
        invoices.agg(money_sum("total_amount")).first()[0],
        payments.agg(money_sum("amount")).first()[0],
    )
    actual = tuple(balances.agg(money_sum("invoiced"), money_sum("paid")).first())
    if actual != expected:
        raise MigrationError(
            f"invoiced and paid should total {expected}, but total {actual} in the target"
        )
