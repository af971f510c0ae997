"""Tests for snapshot loads, text exports, migrations and cutover checks."""

from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from haulbook import Snapshot, Warehouse
from haulbook.plans.migration import customers, cutover, loading, operations
from haulbook.plans.migration.copying import MigrationError
from haulbook.sources.snapshot import SchemaError
from tests.support.odd_data import TEXTS
from tests.support.results import collect_tables, values
from tests.support.snapshots import (
    NOW,
    TODAY,
    to_arrow_table,
    make_status_event,
    write_snapshot,
)

PAYMENT_HEADER = "payment_id|invoice_id|payment_date|amount|payment_method|reference_number|processed_by|notes"


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, tmp_path / "target")


def test_reload_overwrites_previous_load(spark, tmp_path, target):
    tables = {
        "freight_customers": [{"customer_type": "X"}],
        "freight_orders": [{}, {"customer_id": 2}, {"priority": ""}],
    }
    source = Snapshot(spark, write_snapshot(tmp_path / "source", tables))
    loading.load_snapshot(source, target)
    loading.load_snapshot(source, target)
    assert (
        target["freight_orders"].collect()
        == source["freight_orders"].where("order_id = 1").collect()
    )
    assert values(target["freight_orders_quarantine"], "reason") == [
        "bad_reference",
        "bad_code",
    ]


def test_load_fails_on_schema_mismatch(spark, tmp_path, target):
    source = Snapshot(spark, write_snapshot(tmp_path / "source", {}))
    payments = (
        to_arrow_table("payments", [{}])
        .drop(["notes", "amount"])
        .append_column("amount", pa.array([1.5]))
    )
    pq.write_table(payments, source.path("payments"))
    with pytest.raises(
        SchemaError,
        match="amount should be .* but is double; notes should be string but is missing",
    ):
        loading.load_snapshot(source, target)
    assert list(target) == []


def test_export_round_trip_preserves_arbitrary_text(office, tmp_path, target):
    texts = [
        *TEXTS,
        None,
        "%25",
        '""',
        "\\",
        "\0",
        "#x",
        "\t ",
        " \x85",
        "﻿",
        "🚚" * 50_000,
    ]
    source = office(
        payments=[
            {"payment_method": text, "notes": text, "amount": "0.0001"}
            for text in texts
        ]
    )
    row_count = loading.export_table(
        source, table="payments", folder=str(tmp_path / "export")
    )
    loading.import_table(
        target,
        table="payments",
        folder=str(tmp_path / "export"),
        expected_rows=row_count,
    )
    assert collect_tables(target, "payments") == collect_tables(source, "payments")


def test_unparsable_lines_are_quarantined(tmp_path, target):
    # The last two lines are deliberately corrupt.
    lines = [
        PAYMENT_HEADER,
        "1|2|2025-01-01 00:00:00|3.5|%N||a%7Cb|NULL",
        "2|2|noon|1||||",
        "3|cut off",
    ]
    export_path = tmp_path / "payments.txt"
    export_path.write_text("\n".join(lines))

    with pytest.raises(MigrationError):
        loading.import_table(
            target, table="payments", folder=str(export_path), expected_rows=3
        )
    assert list(target) == []
    loading.import_table(target, table="payments", folder=str(export_path))

    assert target["payments"].first()[3:] == (Decimal("3.5"), None, "", "a|b", "NULL")
    assert values(target["payments_quarantine"], "reason") == [
        "bad_payment_date",
        "wrong_field_count",
    ]
    with pytest.raises(SchemaError):
        loading.import_table(target, table="invoices", folder=str(export_path))


def test_customer_migration_dry_run_copy_and_sync(office, target):
    source = office(
        freight_customers=[{}, {"customer_type": "G"}, {"customer_type": "g"}]
    )
    preview_df = customers.copy_customers(source, target, dry_run=True)
    assert values(preview_df, "source_rows", "rejected", "added") == [(3, 1, 2)]
    assert "customers" not in target

    customers.copy_customers(source, target)
    assert values(customers.copy_customers(source, target), "added", "in_target") == [
        (0, 2)
    ]
    assert values(target["customers_quarantine"], "customer_type", "reason") == [
        ("g", "unknown_type")
    ]

    updated_source = office(
        freight_customers=[
            {"fax": "1"},
            {"customer_type": "G", "current_balance": 5},
            {},
        ]
    )
    assert values(customers.sync_customers(updated_source, target).rows, "action") == [
        "updated",
        "unchanged",
        "inserted",
    ]
    assert customers.sync_customers(updated_source, target).tally.rows_affected == 0


def test_items_are_not_migrated_without_parent_order(office, target):
    orders = [{}, {"status": "Failed"}, {"status": "Lost"}]
    source = office(
        freight_orders=orders,
        order_items=[{"order_id": order_id} for order_id in (1, 2, 3, 4)],
    )
    operations.copy_orders(source, target)
    assert (
        target["order_items"].collect()
        == source["order_items"].where("order_id = 1").collect()
    )
    assert values(target["order_items_quarantine"], "item_id", "reason") == [
        (4, "missing_order")
    ]
    assert values(target["freight_orders_quarantine"], "order_id") == [3]


def test_billing_migration_requires_matching_totals(office, target):
    source = office(
        invoices=[{}, {}],
        payments=[
            {"reference_number": "A"},
            {"reference_number": "A", "invoice_id": 9},
        ],
    )
    operations.copy_billing(source, target)
    assert values(target["payments_quarantine"], "payment_id") == [2]
    assert target["orders_invoiced_twice"].collect() == [(1, 2)]
    assert target["repeated_payment_references"].collect() == [("A", 2)]

    with target.transaction() as tx:
        tx.update("payments", tx["payments"], amount=lit(11))
    with pytest.raises(MigrationError):
        operations.copy_billing(source, target)


def test_dispatch_migration_is_idempotent(office, target):
    source = office(
        drivers=[{"license_expiry_date": NOW}, {}],
        vehicles=[{}],
        shipments=[{}, {"driver_id": 2}],
    )
    operations.copy_dispatch(source, target)
    assert values(operations.copy_dispatch(source, target), "added") == [0, 0, 0]
    assert values(target["drivers"], "license_expiry_date") == [TODAY]
    assert values(target["shipments"], "shipment_id") == [1]


def test_any_balance_discrepancy_blocks_cutover(office):
    assert cutover.reconcile_balances(
        office(invoices=[{"paid_amount": 10}], payments=[{}])
    ).passed
    result = cutover.reconcile_balances(
        office(invoices=[{"paid_amount": "10.01"}, {"customer_id": 2}], payments=[{}])
    )
    assert (
        result.compared,
        result.passed,
        values(result.rows, "beyond_tolerance"),
    ) == (2, False, [False])


def test_status_events_match_audit_log_within_two_second_tolerance(office):
    offsets = [-4, -2.000001, -2, -1, 0, 1.5, 2, 2.000001, 4]
    log, events = [], []
    for order_id in range(1, 9):
        logged_at = NOW + timedelta(seconds=order_id / 2)
        entry = {
            "table_name": "Orders",
            "action": "UPDATE",
            "new_values": "Status=Failed;",
        }
        log.append(entry | {"record_id": order_id, "changed_date": logged_at})
        events += [
            make_status_event(
                "Failed", logged_at + timedelta(seconds=offset), order_id=order_id
            )
            for offset in offsets
        ]

    result = cutover.compare_order_statuses(office(audit_log=log, bus_events=events))

    assert values(result.rows, "event_id") == [
        n for n, offset in enumerate(offsets * 8, start=1) if abs(offset) > 2
    ]
    for count, passed in [(999, False), (1000, True)]:
        assert (
            cutover.compare_order_statuses(
                office(audit_log=log, bus_events=events[4:5] * count)
            ).passed
            is passed
        )


def test_daily_report_check_requires_matching_counts(office):
    events = [
        make_status_event("Assigned", NOW),
        make_status_event("Failed", NOW + timedelta(days=1)),
    ]
    shipments = [{"assigned_date": NOW, "status": "Failed"}]
    assert cutover.compare_daily_reports(
        office(shipments=shipments, bus_events=events)
    ).passed
    assert not cutover.compare_daily_reports(
        office(shipments=shipments, bus_events=events[:1])
    ).passed


def test_rate_card_migration_is_idempotent(office, target):
    source = office(pricing_rules=[{}, {"is_active": False}])
    operations.copy_rates(source, target)
    assert values(operations.copy_rates(source, target), "added", "in_target") == [
        (0, 2)
    ]
