"""Tests for report options, boundary values, and the accuracy of approximate reports."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from haulbook.plans.reports import drivers, queries, receivables, revenue, shipments
from haulbook.plans.reports.quality import check_quality
from tests.support.results import values
from tests.support.snapshots import NOW, TODAY, ago, write_snapshot


def test_star_rating_boundaries(spark):
    cases = [
        (0, 0, None),
        (19, 20, 5),
        (949, 1000, 4),
        (17, 20, 4),
        (3, 4, 3),
        (3, 5, 2),
        (5999, 10_000, 1),
    ]
    counts = spark.createDataFrame(cases, "on_time long, delivered long, stars int")
    assert (
        counts.withColumn(
            "stars", drivers.star_rating(col("on_time"), col("delivered"))
        ).collect()
        == cases
    )


def test_driving_hours_merges_overlaps_and_splits_at_midnight(office):
    day = datetime(2025, 3, 9)
    hours = [(1, 9), (2, 3), (8, 11), (22, 48), (5, 4)]
    trips = [
        {
            "start_time": day + timedelta(hours=start),
            "end_time": day + timedelta(hours=end),
        }
        for start, end in hours
    ]
    daily_df = drivers.driving_hours(office(shipments=trips), max_hours=12).drop(
        "driver_id"
    )
    assert values(daily_df, "trips", "driving_seconds", "over_limit") == [
        (4, 12 * 3600, False),
        (1, 24 * 3600, True),
    ]


def test_driver_report_options(office):
    store = office(
        drivers=[{"home_base": "Ely"}, {}], shipments=[{}, {"assigned_date": NOW}]
    )
    assert values(
        drivers.availability(store, as_of=NOW, home_base="Ely"), "driver_id"
    ) == [1]
    assert values(
        drivers.performance(store, end=NOW, start=ago(days=60), driver_id=1),
        "total_assigned",
    ) == [2]
    assert values(drivers.scorecards(store, month=TODAY), "total_runs") == [1, 0]
    assert (
        drivers.schedule(
            store, first_day=TODAY - timedelta(days=90), last_day=TODAY, driver_id=2
        ).count()
        == 91
    )
    with pytest.raises(ValueError):
        drivers.schedule(store, first_day=TODAY - timedelta(days=91), last_day=TODAY)


def test_shipment_report_options(office):
    store = office(
        freight_customers=[{}],
        freight_orders=[{"priority": priority} for priority in "NUH"],
        shipments=[
            {"order_id": order_id, "assigned_date": ago(hours=2 * order_id)}
            for order_id in (1, 2, 3)
        ],
        drivers=[{"home_base": "Ely"}],
        vehicles=[{}],
    )
    assert values(shipments.board(store, as_of=NOW), "position") == [2, 3, 1]
    assert values(shipments.board(store, as_of=NOW, urgent_first=True), "position") == [
        3,
        1,
        2,
    ]
    assert shipments.board(store, as_of=NOW, home_base="Rye").isEmpty()
    assert values(shipments.delays(store, as_of=NOW), "delay_reason") == [
        "Not picked up (>6h)"
    ]
    assert values(
        shipments.delays(store, as_of=NOW, pickup_hours=1, start=ago(hours=4)),
        "shipment_id",
    ) == [1, 2]
    assert values(shipments.tracking(store, order_id=2), "shipment_id") == [2]
    assert values(
        shipments.daily_summary(store, end=ago(hours=4)), "total_shipments"
    ) == [2]


def test_finance_report_options(office):
    store = office(
        freight_customers=[{}, {"customer_type": "P"}],
        freight_orders=[{"status": "Delivered", "total_cost": 5}, {"customer_id": 2}],
        invoices=[
            {"due_date": ago(days=1)},
            {"due_date": NOW, "paid_amount": 60},
            {"customer_id": 2, "order_id": 2},
        ],
    )
    assert values(
        receivables.collections_list(store, today=TODAY, overdue_only=True),
        "invoice_id",
    ) == [1]
    assert values(
        receivables.collections_list(store, today=TODAY, min_amount=Decimal(41)),
        "invoice_id",
    ) == [1, 3]
    assert values(
        receivables.collections_list(store, today=TODAY, customer_id=2), "invoice_id"
    ) == [3]
    assert values(receivables.invoice_records(store, order_id=1), "invoice_id") == [
        1,
        2,
    ]
    assert values(revenue.best_customers(store, end=NOW, count=1), "customer_id") == [1]
    assert values(
        revenue.best_customers(store, end=NOW, customer_type="P"), "customer_id"
    ) == [2]
    assert values(
        revenue.revenue_by_period(store, end=NOW, customer_id=1),
        "period",
        "outstanding",
    ) == [(8, 140)]
    with pytest.raises(ValueError):
        revenue.revenue_by_period(store, end=NOW, grains=["Hour"])


def test_quality_counts_include_checks_with_no_violations(office):
    store = office(freight_orders=[{}, {}])
    check_quality(store)
    counts = dict(store["quality_counts"].collect())
    assert counts.pop("null_cost") == 2
    assert list(counts.values()) == [0] * 5


def test_revenue_rollup_has_approximate_customer_counts_and_exact_totals(
    spark, tmp_path
):
    randrange = random.Random(7).randrange
    days = [
        datetime(2024, 12, 31),
        datetime(2025, 1, 1),
        datetime(2025, 1, 2),
        datetime(2025, 2, 1),
    ]
    invoices = [
        {"invoice_date": days[randrange(3)], "customer_id": randrange(30_000)}
        for _ in range(40_000)
    ]
    invoices.append({"invoice_date": days[3], "customer_id": 1})
    snapshot_dir = write_snapshot(
        tmp_path, {"invoices": [*invoices, {"status": "Void"}]}
    )

    rows = queries.revenue_rollup_approx(spark, snapshot_dir).collect()

    assert len(rows) == 4 + 3 + 2 + 1
    for row in rows:
        prefix = "" if row.grain == "all" else row.period
        customers = [
            invoice["customer_id"]
            for invoice in invoices
            if str(invoice["invoice_date"]).startswith(prefix)
        ]
        assert (row.invoice_count, row.total_billed) == (
            len(customers),
            100 * len(customers),
        )
        assert row.unique_customers == pytest.approx(len(set(customers)), rel=0.03)


def test_daily_revenue_supports_incremental_refresh(office):
    store = office(
        invoices=[{}, {"invoice_date": NOW}, {"invoice_date": NOW, "customer_id": 2}]
    )
    revenue.summarize_daily_revenue(store)
    with store.transaction() as tx:
        tx.delete("invoices", tx["invoices"].where("customer_id = 1"))
    revenue.summarize_daily_revenue(store, since=TODAY)
    assert values(
        revenue.revenue_rollup(store).where("grain = 'all'"),
        "invoice_count",
        "unique_customers",
    ) == [(2, 2)]


def test_lane_quantiles_are_within_rank_error_tolerance(spark, tmp_path):
    randrange = random.Random(8).randrange
    durations_by_order = {
        1: sorted(randrange(100_000) for _ in range(30_000)),
        2: [0, 9],
    }
    trips = [
        {
            "order_id": order_id,
            "status": "Delivered",
            "actual_pickup_time": ago(minutes=minutes),
            "actual_delivery_time": NOW,
        }
        for order_id, durations in durations_by_order.items()
        for minutes in [*durations, -1]
    ]
    orders = [{"pickup_state": "AL", "delivery_state": "GA"}, {"pickup_state": "al"}]
    snapshot_dir = write_snapshot(
        tmp_path, {"freight_orders": orders, "shipments": trips}
    )

    rows = sorted(queries.delivery_time_quantiles(spark, snapshot_dir).collect())

    assert [row[:2] for row in rows] == [("AL-GA", 30_000), ("al-??", 2)]
    for row, durations in zip(rows, durations_by_order.values()):
        for name, prob in shipments.QUANTILES.items():
            min_rank = math.floor((prob - 0.001) * len(durations))
            max_rank = math.ceil((prob + 0.001) * len(durations))
            assert row[name] in durations[max(min_rank - 1, 0) : max_rank]
