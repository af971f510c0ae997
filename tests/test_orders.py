"""Tests for order job writes and order view options."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from haulbook.plans.orders import views
from haulbook.plans.orders.status_changes import merge_order_version
from tests.support.results import values
from tests.support.snapshots import NOW, ago, make_requests

STATUS_SEQUENCE = ["Delivered", "PickedUp", "InTransit", "Delivered", "Assigned"]
IN_PROGRESS_ORDER_TABLES = {
    "freight_customers": [{}],
    "freight_orders": [{"status": "Assigned", "total_cost": 80, "shipped_date": NOW}],
    "shipments": [{}, {"status": "Failed", "driver_id": 2, "vehicle_id": 2}],
    "drivers": [{"status": "OnRoute"}] * 2,
    "vehicles": [{"status": "InUse"}] * 2,
    "write_requests": [
        *make_requests(
            "order_status",
            *({"order_id": 1, "new_status": status} for status in STATUS_SEQUENCE)
        ),
        *make_requests(
            "cancel_order", {"order_id": 1, "notes": "no stock"}, {"order_id": 1}
        ),
    ],
}


def test_merge_order_version_audits_changed_rows_and_sets_last_modified(office):
    store = office(freight_orders=[{"total_cost": "0.505"}, {"total_cost": 2}])

    merge_order_version(
        store,
        store["freight_orders"].withColumn("total_cost", lit(Decimal("2.00"))),
        as_of=NOW,
    )

    assert values(store["freight_orders"], "total_cost", "last_modified_by") == [
        (2, "system"),
        (2, None),
    ]
    assert values(store["audit_log"], "old_values", "changed_date") == [
        ("Status=Pending;TotalCost=0.51", NOW)
    ]


def test_merge_order_version_emits_one_event_per_status_change(office):
    store = office(freight_orders=[{}, {}])
    updates_df = office(freight_orders=[{"status": "Cancelled"}, {"total_cost": 2}])[
        "freight_orders"
    ]
    for _ in range(2):
        merge_order_version(store, updates_df, as_of=NOW)
    assert values(store["order_outbox"], "order_id", "event_type", "order_seq") == [
        (1, "OrderCancelled", 1)
    ]


def test_view_options(office):
    orders = [{"order_date": ago(days=days)} for days in (1, 2, 3)] + [
        {"status": "Cancelled"},
        {"customer_id": 2},
    ]
    store = office(
        freight_customers=[{}, {}],
        freight_orders=orders,
        shipments=[{"order_id": 2, "driver_id": 5}],
    )

    page_df = views.order_pages(
        store, customer_id=1, status="Pending", page_size=2, page=2
    )
    assert values(page_df, "order_id", "row_num", "total_rows") == [(3, 3, 3)]
    assert values(views.order_history(store, as_of=NOW, days_back=2), "order_id") == [
        1,
        2,
    ]
    assert (
        views.order_history(
            store, as_of=NOW, customer_id=1, include_cancelled=True
        ).count()
        == 4
    )
    assert values(views.search_orders(store, driver_id=5), "order_id") == [2]
    assert values(
        views.search_orders(store, sort_by="order_id", max_rows=2), "order_id"
    ) == [5, 4]
    assert values(
        views.pending_queue(store, as_of=NOW, overdue_after_hours=24), "is_overdue"
    ) == [0, 1, 1, 1]
    assert values(views.order_parts(store, order_id=2)["header"], "order_id") == [2]


@pytest.mark.parametrize(
    "view, options",
    [
        (views.order_pages, {"page": 0}),
        (views.order_pages, {"page_size": 0}),
        (views.search_orders, {"sort_by": "created_by"}),
        (views.search_orders, {"direction": "up"}),
    ],
)
def test_invalid_view_options_are_rejected(office, view, options):
    with pytest.raises(ValueError):
        view(office(), **options)
