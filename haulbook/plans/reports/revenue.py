"""Reports on revenue by period, revenue by customer and revenue leakage."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dayofmonth,
    dayofyear,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from haulbook.functions.clock import (
    add_months,
    timestamp_literal,
    as_date,
    days_between,
    sunday_week,
    filter_between,
)
from haulbook.functions.columns import as_map, require_one_of, filter_by_all
from haulbook.functions.money import to_money, money_sum
from haulbook.operators.joins import semi_join, lookup_join
from haulbook.operators.numbering import top_n
from haulbook.plans.billing.balances import compute_open_balances
from haulbook.plans.billing.invoicing import uninvoiced
from haulbook.plans.nightly.steps import delivered_orders, shipped_recently
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

# Maps each grain to its period-number function. LegacyDay uses day of month, so it merges days across months.
GRAINS = {
    "Day": dayofyear,
    "Week": sunday_week,
    "Month": F.month,
    "LegacyDay": dayofmonth,
}

DAILY_REVENUE = "daily_revenue"

# 2^14 registers cap each daily HyperLogLog sketch of customers at 16 KB, with a standard error under 1%.
SKETCH_PRECISION = 14


def revenue_by_period(
    tables: Tables,
    *,
    end: datetime,
    start: datetime | None = None,
    grains: Sequence[str] = ("Month",),
    customer_id: int | None = None,
) -> DataFrame:
    """Aggregate billed, collected and outstanding revenue per period. `start` defaults to six months before `end`."""
    for grain in grains:
        require_one_of("grain", grain, GRAINS)
    invoices = filter_by_all(_get_non_void_invoices(tables), customer_id=customer_id)
    invoices = filter_between(
        invoices, "invoice_date", start or add_months(end, -6), end
    )
    daily = invoices.groupBy(as_date("invoice_date").alias("day"), "customer_id").agg(
        F.count("*").alias("invoices"),
        F.sum("total_amount").alias("billed"),
        F.sum("paid_amount").alias("collected"),
    )
    periods = as_map({grain: GRAINS[grain]("day") for grain in grains})
    exploded = daily.select(
        "*",
        F.year("day").alias("invoice_year"),
        explode(periods).alias("grain", "period"),
    )
    return exploded.groupBy("grain", "invoice_year", "period").agg(
        F.sum("invoices").alias("invoice_count"),
        money_sum("billed").alias("total_billed"),
        money_sum("collected").alias("total_collected"),
        to_money(money_sum("billed") - money_sum("collected")).alias("outstanding"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def summarize_daily_revenue(
    store: Warehouse, *, since: date | None = None
) -> DataFrame:
    """Write daily revenue with an HLL sketch of customers. If `since` is set, overwrite only from that date onward."""
    with store.transaction() as tx:
        invoices = (
            _get_non_void_invoices(tx)
            if since is None
            else _get_non_void_invoices(tx).where(
                col("invoice_date") >= timestamp_literal(since)
            )
        )
        daily = invoices.groupBy(as_date("invoice_date").alias("day")).agg(
            F.count("*").alias("invoice_count"),
            money_sum("total_amount").alias("total_billed"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
        if since is None:
            return tx.replace(DAILY_REVENUE, daily).rows()
        return tx.replace_where(DAILY_REVENUE, col("day") >= since, daily).rows()


def revenue_rollup(tables: Tables) -> DataFrame:
    """Roll up revenue and approximate distinct customers by day, month, year and overall, using only daily summaries."""
    day = col("day").cast("string")
    month = substring_index(day, "-", 2)
    year = substring_index(day, "-", 1)
    grains = explode(as_map({"day": day, "month": month, "year": year, "all": "all"}))
    by_period = (
        tables[DAILY_REVENUE]
        .select("*", grains.alias("grain", "period"))
        .groupBy("grain", "period")
    )
    return by_period.agg(
        F.sum("invoice_count").alias("invoice_count"),
        money_sum("total_billed").alias("total_billed"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
    )


def best_customers(
    tables: Tables,
    *,
    end: datetime,
    start: datetime | None = None,
    count: int = 20,
    customer_type: str | None = None,
) -> DataFrame:
    """Return the top active customers by delivered revenue. `start` defaults to three months before `end`."""
    orders = filter_between(
        tables["freight_orders"], "order_date", start or add_months(end, -3), end
    )
    revenue = when(col("status") == "Delivered", col("total_cost"))
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        money_sum(revenue).alias("total_revenue"),
        zeroifnull(try_divide(F.sum(revenue).cast("double"), F.count(revenue))).alias(
            "avg_order_value"
        ),
    )
    profile_cols = ["company_name", "customer_type", "sales_rep_name"]
    customers = filter_by_all(
        tables["freight_customers"], customer_type=customer_type, is_active=True
    )
    accounts = customers.select(
        "customer_id", *profile_cols, "credit_limit", "current_balance"
    )
    top_customers = top_n(
        order_stats.join(accounts, "customer_id"),
        [desc("total_revenue"), "customer_id"],
        count,
    )
    balances = compute_open_balances(
        semi_join(tables["invoices"], top_customers, "customer_id")
    )
    return top_customers.join(balances, "customer_id", "left").select(
        "customer_id",
        col("position").cast("int"),
        *profile_cols,
        *order_stats.columns[1:],
        to_money(zeroifnull("open_balance")).alias("outstanding_balance"),
        "credit_limit",
        "current_balance",
    )


def missed_billing(tables: Tables, *, today: date) -> DataFrame:
    """Return uninvoiced delivered orders with the reason the nightly billing job has not processed each one."""
    cause = (
        when(isnull("shipped_date"), "no_shipped_date")
        .when(col("is_billed"), "flagged_billed")
        .when(~shipped_recently(today), "outside_window")
        .otherwise("due_tonight")
    )
    age_days = days_between(coalesce("shipped_date", "order_date"), lit(today))
    unbilled = uninvoiced(tables, delivered_orders(tables))
    return unbilled.select(
        "order_id",
        "customer_id",
        "total_cost",
        age_days.alias("age_days"),
        cause.alias("cause"),
    )


def doubled_discounts(tables: Tables) -> DataFrame:
    """Return invoices that reapplied a discount already included in the order cost, with the lost revenue."""
    invoices = _get_non_void_invoices(tables).where(col("discount_amount") > 0)
    discounted = tables["freight_orders"].where(col("discount_pct") > 0)
    orders = discounted.select(
        "order_id", col("total_cost").alias("sub_total"), "discount_pct"
    )
    double_discounted = invoices.join(orders, ["order_id", "sub_total"]).select(
        "invoice_id",
        "order_id",
        "customer_id",
        "discount_pct",
        col("discount_amount").alias("lost_amount"),
        to_money(col("total_amount") + col("discount_amount")).alias("corrected_total"),
    )
    losses = double_discounted.groupBy("customer_id").agg(
        money_sum("lost_amount").alias("customer_lost")
    )
    return lookup_join(double_discounted, losses, "customer_id").select(
        *double_discounted.columns, "customer_lost"
    )


def _get_non_void_invoices(tables: Tables) -> DataFrame:
    return tables["invoices"].where(col("status") != "Void")
