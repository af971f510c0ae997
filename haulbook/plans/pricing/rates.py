"""Rate lookup and order price calculation."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulbook.functions.clock import timestamp_literal
from haulbook.functions.columns import filter_by_all
from haulbook.functions.money import percent_to_fraction, to_money, to_cents
from haulbook.operators.joins import fits_broadcast, lookup_join
from haulbook.plans import audit
from haulbook.plans.settings import FUEL_SURCHARGE
from haulbook.sources.schemas import WEIGHT
from haulbook.sources.snapshot import Tables

# Pricing parameters that are not stored in the rate card.
DEFAULT_MILES = 50
FALLBACK_BASE_RATE = Decimal("500.00")
FALLBACK_PER_MILE_RATE = Decimal("0.90")
HAZMAT_FEE = Decimal("75.00")
HIGH_PRIORITY_FACTOR = Decimal("1.10")
URGENT_PRIORITY_FACTOR = Decimal("1.25")

# When several rules match, the one that sorts highest by these columns takes precedence.
RULE_PRECEDENCE = ["effective_date", "rule_id"]

PRICE_INPUTS = [
    "customer_type",
    "total_weight",
    "estimated_miles",
    "priority",
    "is_hazmat",
    "discount_pct",
]


def priceable_orders(tables: Tables) -> DataFrame:
    """Return orders that have a matching customer, with the `customer_type` used for rate lookup."""
    customer_types = tables["freight_customers"].select("customer_id", "customer_type")
    return tables["freight_orders"].join(customer_types, "customer_id")


def charged_weight() -> Column:
    return zeroifnull("total_weight")


def charged_miles() -> Column:
    return coalesce("estimated_miles", lit(DEFAULT_MILES))


def with_price(
    tables: Tables,
    orders: DataFrame,
    priced_at: Column,
    fuel_surcharge: Decimal | None = None,
) -> DataFrame:
    """Add `price` and the applied `rule_id` (null for the fallback rate). Requires the PRICE_INPUTS columns."""
    *_, price = _price_steps(FUEL_SURCHARGE.value(tables, fuel_surcharge))
    orders_with_rates = _with_rates(orders, tables["pricing_rules"], priced_at)
    return orders_with_rates.select(*orders.columns, "rule_id", price.alias("price"))


def explain_prices(
    tables: Tables,
    *,
    as_of: datetime,
    order_id: int | None = None,
    fuel_surcharge: Decimal | None = None
) -> DataFrame:
    """Break down each order's price into charges and discount, rounded to cents so that they reconcile to the price."""
    orders_with_rates = _with_rates(
        filter_by_all(priceable_orders(tables), order_id=order_id),
        tables["pricing_rules"],
        timestamp_literal(as_of),
    )
    subtotals = _price_steps(FUEL_SURCHARGE.value(tables, fuel_surcharge))
    base_cost, with_fuel, with_hazmat, list_price, price = map(to_cents, subtotals)
    return orders_with_rates.select(
        "order_id",
        "rule_id",
        base_cost.alias("base_cost"),
        to_money(with_fuel - base_cost).alias("fuel_surcharge"),
        to_money(with_hazmat - with_fuel).alias("hazmat_fee"),
        to_money(list_price - with_hazmat).alias("priority_charge"),
        to_money(list_price - price).alias("discount_amount"),
        price.alias("price"),
    )


def build_fallback_warnings(priced_orders: DataFrame) -> DataFrame:
    """Build audit warnings for priced orders that matched no pricing rule."""
    unmatched = priced_orders.where(isnull("rule_id"))
    return audit.build_entries(
        unmatched, "Orders", "WARN", "order_id", lit("Priced at the fallback rate")
    )


def _with_rates(orders: DataFrame, rules: DataFrame, priced_at: Column) -> DataFrame:
    """Add `rule_id`, `base_rate` and `per_mile_rate` from the latest matching rule, defaulting to the fallback rates."""
    rule_struct = struct(
        *RULE_PRECEDENCE,
        "expiry_date",
        "weight_from",
        "weight_to",
        "base_rate",
        "per_mile_rate",
    )
    rate_card = rules.where("is_active").select(
        col("customer_type").alias("rate_type"), rule_struct.alias("rule")
    )
    lookup_columns = {
        # Government accounts have no rates of their own and pay the regular ones.
        "rate_type": when(col("customer_type") == "G", "R").otherwise(
            col("customer_type")
        ),
        "rated_weight": charged_weight().cast(WEIGHT),
        "rated_at": priced_at,
    }
    return _with_best_rule(
        orders.withColumns(lookup_columns), list(lookup_columns), rate_card
    ).select(
        *orders.columns,
        "rule.rule_id",
        coalesce("rule.base_rate", to_money(FALLBACK_BASE_RATE)).alias("base_rate"),
        coalesce("rule.per_mile_rate", to_money(FALLBACK_PER_MILE_RATE)).alias(
            "per_mile_rate"
        ),
    )


def _with_best_rule(
    orders: DataFrame, lookup_keys: list[str], rate_card: DataFrame
) -> DataFrame:
    """Add the highest-precedence matching `rule`, broadcasting the rules per rate type to avoid shuffling orders.

    If the rate card is too large to broadcast, join the distinct lookup keys to it instead.
    """
    if fits_broadcast(rate_card):
        rules_by_type = rate_card.groupBy("rate_type").agg(
            sort_array(collect_list("rule"), asc=False).alias("best_first")
        )
        orders_with_rules = orders.join(broadcast(rules_by_type), "rate_type", "left")
        return orders_with_rules.withColumn(
            "rule", get(F.filter("best_first", _rule_applies), 0)
        )
    matches = (
        orders.select(*lookup_keys)
        .distinct()
        .join(rate_card, "rate_type")
        .where(_rule_applies(col("rule")))
    )
    return lookup_join(
        orders,
        matches.groupBy(*lookup_keys).agg(F.max("rule").alias("rule")),
        lookup_keys,
    )


def _rule_applies(rule: Column) -> Column:
    weight = col("rated_weight")
    rated_at = col("rated_at")
    in_weight_tier = (rule["weight_from"] <= weight) & (weight < rule["weight_to"])
    is_effective = (rule["effective_date"] <= rated_at) & (
        rule["expiry_date"].isNull() | (rule["expiry_date"] > rated_at)
    )
    return in_weight_tier & is_effective


def _price_steps(fuel_surcharge: Decimal) -> list[Column]:
    """Return the subtotal after each pricing step. Each is cast to the money type, which rounds to four decimals."""
    hazmat_fee = when(col("is_hazmat"), HAZMAT_FEE).otherwise(Decimal(0))
    priority_factor = (
        when(col("priority") == "H", HIGH_PRIORITY_FACTOR)
        .when(col("priority") == "U", URGENT_PRIORITY_FACTOR)
        .otherwise(Decimal(1))
    )
    discount_factor = 1 - percent_to_fraction(greatest("discount_pct", lit(Decimal(0))))

    base_cost = to_money(col("base_rate") + charged_miles() * col("per_mile_rate"))
    with_fuel = to_money(base_cost * lit(1 + fuel_surcharge))
    with_hazmat = to_money(with_fuel + hazmat_fee)
    list_price = to_money(with_hazmat * priority_factor)
    return [
        base_cost,
        with_fuel,
        with_hazmat,
        list_price,
        to_cents(to_money(list_price * discount_factor)),
    ]
