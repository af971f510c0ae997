"""Tests for price calculation and the jobs that persist prices."""

from decimal import Decimal

import pytest

from haulbook.operators import joins
from haulbook.plans.pricing.jobs import compare_prices, price_orders, reprice_orders
from haulbook.plans.pricing.rates import explain_prices
from tests.support.results import values
from tests.support.snapshots import NOW, ago

RATE_CARD = [
    dict(
        zip(
            ["customer_type", "weight_from", "weight_to", "base_rate", "per_mile_rate"],
            rule,
        )
    )
    for rule in [
        ("R", 0, 50, 25, "0.85"),
        ("R", 50, 200, 45, "0.80"),
        ("R", 1000, 99_999, 200, "0.65"),
        ("P", 50, 200, 40, "0.70"),
        ("P", 200, 500, 65, "0.65"),
        ("C", 1000, 99_999, 150, "0.45"),
    ]
]

# Customer type, weight, miles, hazmat, priority, discount and the hand-calculated expected price.
KNOWN_PRICES = [
    ("R", 100, 50, False, "N", 0, "97.75"),
    ("G", 100, 50, False, "N", 0, "97.75"),
    ("R", 100, 50, True, "N", 0, "172.75"),
    ("R", 100, 50, True, "U", 0, "215.94"),
    ("R", 100, 50, False, "H", 0, "107.53"),
    ("R", 100, 50, False, "N", 10, "87.98"),
    ("R", 100, 50, False, "N", 50, "48.88"),
    ("R", 100, 50, False, "N", -5, "97.75"),
    ("R", None, None, False, "N", 0, "77.63"),
    ("P", 200, 50, False, "N", 0, "112.13"),
    ("C", 1000, 200, False, "N", 0, "276.00"),
    ("R", 1500, 100, True, "H", 15, "355.07"),
    ("R", 99_999, 50, False, "N", 0, "626.75"),
]


def test_known_prices(office):
    fields = [
        "total_weight",
        "estimated_miles",
        "is_hazmat",
        "priority",
        "discount_pct",
    ]
    store = office(
        pricing_rules=RATE_CARD,
        freight_customers=[{"customer_type": case[0]} for case in KNOWN_PRICES],
        freight_orders=[
            dict(zip(fields, case[1:]), customer_id=n)
            for n, case in enumerate(KNOWN_PRICES, start=1)
        ],
    )
    assert values(price_orders(store, as_of=NOW), "price") == [
        Decimal(case[-1]) for case in KNOWN_PRICES
    ]
    for row in explain_prices(store, as_of=NOW).collect():
        charges = (
            row.base_cost + row.fuel_surcharge + row.hazmat_fee + row.priority_charge
        )
        assert charges - row.discount_amount == row.price


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_pricing_uses_latest_effective_rule(office, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rules = [
        {"effective_date": NOW},
        {"effective_date": NOW},
        {},
        {"effective_date": NOW, "is_active": False},
        {"effective_date": NOW, "expiry_date": NOW},
        {"effective_date": ago(seconds=-1)},
    ]
    store = office(
        pricing_rules=rules,
        freight_customers=[{}],
        freight_orders=[{}, {}, {"total_weight": -1}],
    )
    assert values(explain_prices(store, as_of=NOW), "rule_id") == [2, 2, None]


def test_only_missing_costs_are_set_unless_forced(office):
    orders = [
        {"total_cost": 7, "total_weight": -1},
        {"total_cost": 0},
        {"total_weight": -1},
        {"customer_id": 9},
    ]
    store = office(pricing_rules=[{}], freight_customers=[{}], freight_orders=orders)

    price_orders(store, as_of=NOW)
    assert values(store["freight_orders"], "total_cost") == [
        7,
        115,
        Decimal("626.75"),
        None,
    ]
    assert values(store["freight_orders"], "last_modified_date") == [
        None,
        NOW,
        NOW,
        None,
    ]
    assert values(store["audit_log"], "action", "record_id") == [
        ("UPDATE", 2),
        ("UPDATE", 3),
        ("WARN", 3),
    ]

    price_orders(store, as_of=NOW, fuel_surcharge=Decimal("0.2"), force=True)
    assert values(store["freight_orders"], "total_cost") == [654, 120, 654, None]

    price_orders(store, as_of=NOW, order_id=2, force=True)
    assert values(store["freight_orders"], "total_cost") == [654, 115, 654, None]
    assert values(store["order_prices"], "price") == [654, 115, 654]


def test_repricing_dry_run_matches_actual_run(office):
    store = office(
        pricing_rules=[{}],
        freight_customers=[{}, {"customer_type": "G"}],
        freight_orders=[
            {"total_cost": 100},
            {"total_cost": 115},
            {"status": "Assigned"},
            {"customer_id": 2},
        ],
    )

    preview = reprice_orders(store, as_of=NOW, customer_type="R", dry_run=True)
    assert (preview.tally.rows_affected, preview.tally.amount) == (2, 15)
    assert values(store["freight_orders"], "total_cost") == [100, 115, None, None]

    assert reprice_orders(store, as_of=NOW, customer_type="R").tally == preview.tally
    assert values(store["freight_orders"], "total_cost") == [115, 115, None, None]
    assert values(store["audit_log"], "old_values", "new_values") == [
        ("Status=Pending;TotalCost=100.00", "Status=Pending;TotalCost=115.00")
    ]
    with pytest.raises(ValueError):
        reprice_orders(store, as_of=NOW, status="InTransit")


@pytest.mark.parametrize(
    "count, last_cost, passed",
    [(500, "115.01", True), (500, "115.02", False), (499, 115, False)],
)
def test_price_check_enforces_tolerance_and_minimum_sample_size(
    office, count, last_cost, passed
):
    orders = [{"total_cost": 115}] * (count - 1) + [{"total_cost": last_cost}]
    store = office(pricing_rules=[{}], freight_customers=[{}], freight_orders=orders)
    assert compare_prices(store).passed is passed
    assert values(store["cutover_gates"], "compared", "passed") == [(count, passed)]
