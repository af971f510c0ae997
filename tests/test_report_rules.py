"""Tests for the business rules of individual reports, using datasets small enough to verify by hand."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from haulbook import Snapshot
from haulbook.plans.customers import directory
from haulbook.plans.orders import views
from haulbook.plans.reports import drivers, history, receivables, revenue, shipments
from tests.support.results import assert_same_rows, values
from tests.support.snapshots import LAST_MONTH, NOW, TODAY, ago


def test_lookup_returns_each_matching_customer_once(spark, office):
    keys_df = spark.createDataFrame(zip([2, 2, None, 9]), "customer_id long")
    assert values(
        directory.look_up_customers(office(freight_customers=[{}, {}]), keys_df),
        "customer_id",
    ) == [2]


def test_picklist_sorts_active_customers_by_case_insensitive_name_then_id(office):
    customers = [{"company_name": name} for name in ("Beta", "alpha", "ALPHA")] + [
        {"is_active": False}
    ]
    picklist_df = directory.picklist(office(freight_customers=customers))
    assert values(picklist_df, "position", "display") == [
        (3, "Beta (R)"),
        (1, "alpha (R)"),
        (2, "ALPHA (R)"),
    ]


def test_duplicate_groups_match_phone_and_email_transitively_ignoring_placeholders(
    office,
):
    # The contact details are synthetic test data.
    customers = [
        {"phone": "(555) 010-0001"},
        {"phone": "555.010.0001", "email": " Ann@example.com"},
        {"email": "ann@EXAMPLE.com"},
        *[{"phone": "000-000-0000", "email": "none"}] * 2,
    ]
    groups_df = directory.duplicate_groups(office(freight_customers=customers))
    assert values(groups_df, "group_id", "group_size") == [
        (1, 3),
        (1, 3),
        (1, 3),
        (4, 1),
        (5, 1),
    ]


def test_order_records_list_items_by_id_and_shipments_with_known_driver_newest_first(
    office,
):
    store = office(
        freight_customers=[{}],
        freight_orders=[{}, {}, {"customer_id": 9}],
        order_items=[{"item_id": 7}, {"item_id": 3}],
        drivers=[{}],
        vehicles=[{}],
        shipments=[{}, {}, {"driver_id": 9}],
    )
    records_df = views.order_records(store)
    assert values(records_df, "item_list.item_id", "shipment_list.shipment_id") == [
        ([3, 7], [2, 1]),
        ([], []),
    ]


def test_current_shipment_is_latest_picked_up_or_in_transit(office):
    statuses = ["InTransit", "PickedUp", "Assigned", "Delivered"]
    store = office(
        shipments=[*({"status": status} for status in statuses), {"order_id": 2}]
    )
    assert values(
        shipments.current_shipments(store), "order_id", "shipment_id", "status"
    ) == [(1, 2, "PickedUp")]


def test_failures_are_reported_by_assigned_date(office):
    store = office(
        freight_customers=[{}],
        freight_orders=[
            {"delivery_city": "Reno", "delivery_state": "NV"},
            {"delivery_city": "Reno"},
        ],
        drivers=[{}],
        shipments=[
            {"status": "Failed", "end_time": NOW},
            {"status": "Failed", "order_id": 2},
            {},
        ],
    )
    day = LAST_MONTH.date()
    assert values(shipments.daily_failures(store), "report_date", "destination") == [
        (day, "Reno, NV"),
        (day, None),
    ]


def test_tracking_masks_last_name_and_estimates_arrival_in_whole_hours(office):
    in_transit = {"status": "InTransit", "start_time": ago(hours=9)}
    store = office(
        freight_orders=[{"estimated_miles": 199}, {}],
        drivers=[{}, {"last_name": ""}],
        vehicles=[{}],
        shipments=[
            in_transit,
            in_transit | {"order_id": 2, "driver_id": 2},
            in_transit | {"status": "Delivered", "actual_delivery_time": NOW},
            in_transit | {"status": "Failed"},
        ],
    )
    assert values(
        shipments.tracking(store), "driver_initials", "estimated_arrival"
    ) == [
        ("Sam R.", ago(hours=6)),
        ("Sam .", ago(hours=7)),
        ("Sam R.", NOW),
        ("Sam R.", None),
    ]


def test_dashboard_applies_per_metric_filters(office):
    store = office(
        freight_orders=[
            {"order_date": NOW, "total_cost": 8, "required_date": NOW},
            {"order_date": ago(hours=48, minutes=30), "required_date": ago(seconds=1)},
            {"order_date": ago(hours=48, minutes=31)},
            {"order_date": ago(hours=23), "status": "Cancelled"},
        ],
        shipments=[
            {},
            {"order_id": 2},
            {"order_id": 2, "status": "Failed"},
            {"order_id": 9},
        ],
        drivers=[{}, {"terminated_date": LAST_MONTH}, {"status": "LOA"}],
        vehicles=[{}, {}, {"status": "InUse"}],
    )
    assert shipments.dashboard(store, as_of=NOW).collect() == [(2, 8, 2, 1, 3, 1, 1, 2)]


def test_aging_bucket_upper_bounds_are_inclusive(office):
    due_dates = [None, *(ago(days=days) for days in (0, 1, 30, 31, 60, 61, 90, 91))]
    invoices = [
        {"due_date": due, "total_amount": 2**i + 1, "paid_amount": 1}
        for i, due in enumerate(due_dates)
    ]
    store = office(
        freight_customers=[{"credit_limit": 511}],
        invoices=[*invoices, {"status": "Void"}],
    )
    assert receivables.aging(store, today=TODAY).collect() == [
        (1, 9, 3, 12, 48, 192, 256, 511, False)
    ]


def test_order_settles_at_first_timestamp_when_cumulative_payments_cover_billed_amount(
    office,
):
    payments = [(9, 60), (5, 40), (5, -40), (3, 40), (1, -10)]
    store = office(
        freight_orders=[{"order_date": ago(days=20)}, {}],
        shipments=[
            {"status": "Failed"},
            {"status": "Delivered", "actual_delivery_time": ago(days=15)},
        ],
        invoices=[{}, {"status": "Void"}],
        payments=[
            {"payment_date": ago(days=days), "amount": amount}
            for days, amount in payments
        ],
    )
    assert values(
        receivables.order_to_cash(store),
        "attempts",
        "billed",
        "collected",
        "days_to_cash",
    ) == [
        (2, 100, 90, 17),
        (0, 0, 0, None),
    ]


def test_invoice_payments_are_sorted_by_date_and_reconciled_with_paid_amount(office):
    store = office(
        freight_customers=[{}],
        freight_orders=[{}],
        invoices=[{"paid_amount": 25}, {"paid_amount": 4}, {}],
        payments=[{"payment_date": NOW}, {}, {}],
    )
    assert values(receivables.invoice_records(store), "payment_list.payment_id") == [
        [2, 3, 1],
        [],
        [],
    ]
    assert values(receivables.payment_mismatches(store), "payments", "difference") == [
        (3, -5),
        (0, 4),
    ]


def test_missed_billing_reports_first_matching_cause(office):
    window_start = datetime(2025, 9, 23)
    orders = [
        {"shipped_date": NOW},
        {"is_billed": True},
        {"is_billed": True, "shipped_date": LAST_MONTH},
        {"shipped_date": datetime(2025, 9, 22, 23, 59)},
        {"shipped_date": window_start},
    ]
    store = office(
        freight_orders=[{"status": "Delivered"} | order for order in orders],
        invoices=[{"status": "Void"}],
    )
    assert values(revenue.missed_billing(store, today=TODAY), "age_days", "cause") == [
        (41, "no_shipped_date"),
        (41, "flagged_billed"),
        (8, "outside_window"),
        (7, "due_tonight"),
    ]


def test_double_discount_is_flagged_only_when_subtotal_is_already_discounted(office):
    invoice = {"sub_total": 90, "discount_amount": 9, "total_amount": 81}
    store = office(
        freight_orders=[{"total_cost": 90, "discount_pct": 10}],
        invoices=[
            invoice,
            invoice,
            invoice | {"status": "Void"},
            invoice | {"sub_total": 100},
            {"sub_total": 90},
        ],
    )
    losses_df = revenue.doubled_discounts(store)
    assert (
        values(losses_df, "lost_amount", "corrected_total", "customer_lost")
        == [(9, 90, 18)] * 2
    )


def test_schedule_lists_cancelled_shipments_without_counting_them(office):
    shipment_rows = [
        {"shipment_id": 10, "assigned_date": NOW},
        {"assigned_date": NOW, "status": "Cancelled"},
    ]
    schedule_df = drivers.schedule(
        office(drivers=[{}], shipments=shipment_rows),
        first_day=date(2025, 9, 28),
        last_day=TODAY,
    )
    assert values(
        schedule_df.drop("driver_id"), "day_status", "order_count", "shipment_ids"
    ) == [
        ("Weekend", 0, None),
        ("Available", 0, None),
        ("Scheduled", 1, "2, 10"),
    ]


def test_status_history_skips_unchanged_statuses_and_flags_gaps(office):
    def make_entry(hours, old, new):
        changes = {
            "old_values": f"Status={old};TotalCost=1",
            "new_values": f"Status={new};TotalCost=2",
        }
        return {
            "table_name": "Orders",
            "action": "UPDATE",
            "record_id": 1,
            "changed_date": ago(hours=hours),
        } | changes

    log = [
        make_entry(1, "PickedUp", "InTransit"),
        make_entry(3, "Pending", "Assigned"),
        make_entry(2, "Assigned", "Assigned"),
    ]
    store = office(
        audit_log=[
            *log,
            make_entry(0, "InTransit", "Delivered") | {"new_values": "Status=Deliv"},
        ]
    )
    assert values(
        history.status_stays(store), "status", "seconds_in_status", "gap_before"
    ) == [
        ("InTransit", None, True),
        ("Assigned", 7200, False),
    ]


def test_nightly_runs_are_classified_by_outcome(office):
    run_events = [
        ("EOD_START", 1),
        ("EOD_START", 1),
        ("EOD_COMPLETE", 1),
        ("EOD_START", 3),
        ("EOD_START", 99),
    ]
    log = [
        {"action": action, "new_values": f"RunDate=2025-09-{day:02}"}
        for action, day in run_events
    ]
    runs_df = history.nightly_runs(office(audit_log=log))
    assert values(runs_df, "attempts", "outcome") == [
        (2, "completed"),
        (0, "never_started"),
        (1, "broke_off"),
    ]


def test_concurrent_readers_each_get_complete_report(spark, sample_data):
    def read_report(_):
        return history.status_stays(Snapshot(spark, sample_data / "sf0.01")).collect()

    expected = read_report(None)
    with ThreadPoolExecutor(10) as pool:
        for rows in pool.map(read_report, range(10)):
            assert_same_rows(rows, expected)
