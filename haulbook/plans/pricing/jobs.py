"""Jobs that price stored orders."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from haulbook.functions.clock import timestamp_literal
from haulbook.functions.columns import is_true, require_one_of, filter_by_all
from haulbook.functions.money import to_money, money_sum
from haulbook.operators.scratch import materialize
from haulbook.plans import audit
from haulbook.plans.orders.changes import build_change_columns, apply_order_changes
from haulbook.plans.pricing.rates import (
    PRICE_INPUTS,
    build_fallback_warnings,
    priceable_orders,
    with_price,
)
from haulbook.plans.runs import (
    JobResult,
    Tally,
    Verdict,
    record_checkpoint,
    record_cutover_check,
)
from haulbook.sources.warehouse import Warehouse

ORDER_PRICES = "order_prices"
PRICE_DIVERGENCES = "price_divergences"

REPRICEABLE_STATUSES = ["Pending", "Assigned"]
PRICE_TOLERANCE = Decimal("0.01")
MIN_PRICE_COMPARISONS = 500


def price_orders(
    store: Warehouse,
    *,
    as_of: datetime,
    order_id: int | None = None,
    fuel_surcharge: Decimal | None = None,
    force: bool = False,
) -> DataFrame:
    """Price one or all orders and backfill null or non-positive costs. With `force`, overwrite existing costs too."""
    with store.transaction() as tx:
        priced = with_price(
            tx,
            filter_by_all(priceable_orders(tx), order_id=order_id),
            timestamp_literal(as_of),
            fuel_surcharge,
        )
        should_update_cost = lit(force) | ~is_true(col("total_cost") > 0)
        new_cost = when(should_update_cost, col("price")).otherwise(col("total_cost"))
        result_columns = {"total_cost": new_cost, "cost_was_set": should_update_cost}
        priced = priced.select("order_id", "rule_id", "price", "status", "total_cost")
        priced = materialize(
            priced.withColumns(build_change_columns(cost=new_cost) | result_columns)
        )
        prices = priced.select("order_id", "rule_id", "price", *result_columns)
        write_prices = tx.replace if order_id is None else tx.upsert
        write_prices(ORDER_PRICES, prices)
        newly_priced = audit.with_job_metadata(priced.where("cost_was_set"), as_of)
        apply_order_changes(tx, newly_priced, build_fallback_warnings(newly_priced))
    return prices


def reprice_orders(
    store: Warehouse,
    *,
    as_of: datetime,
    status: str = "Pending",
    customer_type: str | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Reprice pending or assigned orders at the current rates. A dry run previews the changes without applying them."""
    require_one_of("status", status, REPRICEABLE_STATUSES)
    with store.transaction() as tx:
        selected_orders = filter_by_all(
            priceable_orders(tx), status=status, customer_type=customer_type
        )
        repriced = with_price(tx, selected_orders, timestamp_literal(as_of)).select(
            "order_id",
            "customer_type",
            col("total_cost").alias("old_cost"),
            col("price").alias("new_cost"),
            to_money(col("price") - zeroifnull("total_cost")).alias("price_change"),
        )
        repriced = materialize(repriced)
        order_count, total_price_change = repriced.agg(
            count("*"), money_sum("price_change")
        ).first()
        metrics = Tally(rows_affected=order_count, amount=total_price_change)
        if not dry_run:
            changes = repriced.where(
                ~col("old_cost").eqNullSafe(col("new_cost"))
            ).select(
                "order_id",
                lit(status).alias("status_before"),
                lit(status).alias("status_after"),
                col("old_cost").alias("cost_before"),
                col("new_cost").alias("cost_after"),
            )
            apply_order_changes(tx, audit.with_job_metadata(changes, as_of))
            record_checkpoint(tx, "reprice_orders", as_of.date(), metrics)
    return JobResult(repriced, metrics)


def compare_prices(store: Warehouse) -> Verdict:
    """Reconcile each stored cost against the price as of the order date and record the cutover check result."""
    with store.transaction() as tx:
        compared = with_price(tx, priceable_orders(tx), col("order_date")).select(
            "order_id",
            "order_date",
            *PRICE_INPUTS,
            "rule_id",
            col("total_cost").alias("legacy_cost"),
            col("price").alias("new_cost"),
            to_money(F.abs(col("total_cost") - col("price"))).alias("difference"),
        )
        divergences = tx.replace(
            PRICE_DIVERGENCES,
            compared.where(~is_true(col("difference") <= PRICE_TOLERANCE)),
        )
        order_counts = (
            tx["freight_orders"]
            .groupBy("customer_id")
            .count()
            .join(tx["freight_customers"], "customer_id")
        )
        comparison_count = order_counts.agg(zeroifnull(F.sum("count"))).first()[0]
        return record_cutover_check(
            tx, "prices", divergences.rows(), comparison_count, MIN_PRICE_COMPARISONS
        )
