"""Tests for the nightly batch: dry runs, reruns, crash recovery and housekeeping."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from haulbook import Warehouse
from haulbook.plans.nightly import end_of_day, housekeeping, notices
from tests.support.results import collect_tables, crash_at_commit, values
from tests.support.snapshots import NOW, TODAY, ago

BUSINESS_TABLES = ["freight_customers", "freight_orders", "invoices", "drivers"]
NIGHTLY_INPUT_TABLES = {
    "pricing_rules": [{}],
    "freight_customers": [{}],
    "freight_orders": [
        {},
        {"status": "Delivered", "shipped_date": ago(days=7)},
        {"status": "Delivered", "shipped_date": ago(days=8)},
        {"status": "Delivered", "shipped_date": NOW, "customer_id": 9},
    ],
    "invoices": [
        {"due_date": ago(days=1)},
        {"due_date": ago(hours=23.5)},
        {"status": "Overdue"},
    ],
    "drivers": [{"status": "OnRoute"}, {"status": "OnRoute"}, {"status": "OffDuty"}],
    "shipments": [
        {},
        {"driver_id": 2, "status": "Delivered", "assigned_date": ago(hours=16)},
    ],
}
EXPECTED_SUMMARY = [(TODAY, "completed", 1, 115, 1, 2, 1)]


def test_end_of_day_dry_run_through_forced_rerun(office):
    store = office(**NIGHTLY_INPUT_TABLES)
    initial_state = collect_tables(store)
    assert (
        end_of_day.run_end_of_day(store, run_date=TODAY, dry_run=True).collect()
        == EXPECTED_SUMMARY
    )
    assert collect_tables(store) == initial_state

    assert (
        end_of_day.run_end_of_day(store, run_date=TODAY).collect() == EXPECTED_SUMMARY
    )
    assert store["end_of_day_reports"].collect() == EXPECTED_SUMMARY
    assert values(store["invoices"], "status") == [
        "Overdue",
        "Sent",
        "Overdue",
        "Draft",
    ]
    assert values(
        store["freight_orders"].where("is_billed"), "order_id", "total_cost"
    ) == [(2, 115)]
    assert values(store["freight_customers"], "current_balance") == [415]
    assert values(store["drivers"], "status") == ["OnRoute", "Available", "Available"]
    actions = [
        action.removeprefix("EOD_") for action in values(store["audit_log"], "action")
    ]
    assert actions == [
        "START",
        "UPDATE",
        "WARN",
        "STEP",
        "STEP",
        "WARN",
        "STEP",
        "STEP",
        "COMPLETE",
    ]
    assert values(
        store["job_checkpoints"].where("started_at < finished_at"),
        "job",
        "errors",
        "counts",
    ) == [
        ("auto_bill", 1, {}),
        ("count_stale", 0, {}),
        ("mark_overdue", 0, {"already_overdue": 1}),
        ("reset_drivers", 0, {"shift_reset": 1, "recovered": 1}),
    ]

    completed_state = collect_tables(store)
    assert end_of_day.run_end_of_day(store, run_date=TODAY).collect() == [
        (TODAY, "already_done", 0, 0, 0, 0, 0)
    ]
    assert collect_tables(store) == completed_state

    forced_summary_df = end_of_day.run_end_of_day(store, run_date=TODAY, force=True)
    assert forced_summary_df.collect() == [(TODAY, "completed", 0, 0, 0, 0, 1)]
    assert collect_tables(store, *BUSINESS_TABLES) == {
        name: completed_state[name] for name in BUSINESS_TABLES
    }
    assert store["audit_log"].where("table_name = 'Drivers'").count() == 1


def test_end_of_day_recovers_from_crash_in_every_step(spark, office):
    baseline = office(**NIGHTLY_INPUT_TABLES)
    store = office(**NIGHTLY_INPUT_TABLES)
    end_of_day.run_end_of_day(baseline, run_date=TODAY)

    # Commit 1 of each attempt logs its start. The first attempt fails in step 1; each retry gets one step further.
    for failing_commit in [2, 3, 3, 3, 3]:
        with crash_at_commit(failing_commit):
            end_of_day.run_end_of_day(store, run_date=TODAY)
        store = Warehouse(spark, store.root)

    assert (
        end_of_day.run_end_of_day(store, run_date=TODAY).collect() == EXPECTED_SUMMARY
    )
    assert collect_tables(store, *BUSINESS_TABLES) == collect_tables(
        baseline, *BUSINESS_TABLES
    )
    assert store["job_checkpoints"].count() == 4


@pytest.mark.parametrize("hours, recovered", [(16, 0), (15, 1)])
def test_driver_recovery_respects_stuck_after_hours(office, hours, recovered):
    result = end_of_day.recover_drivers(
        office(**NIGHTLY_INPUT_TABLES),
        run_date=TODAY,
        stuck_after_hours=hours,
        dry_run=True,
    )
    assert result.tally.counts["recovered"] == recovered


def test_stale_order_notifications_are_deduplicated_per_day(office):
    store = office(
        freight_customers=[{}],
        freight_orders=[{"order_date": ago(hours=hours)} for hours in (48.6, 48.5)],
    )
    runs = [
        notices.notify_stale_orders(store, as_of=as_of).tally
        for as_of in (NOW, NOW, NOW + timedelta(days=1))
    ]
    assert [(metrics.counts["found"], metrics.rows_affected) for metrics in runs] == [
        (1, 1),
        (1, 0),
        (2, 2),
    ]
    assert store["job_checkpoints"].count() == 3


def test_summary_flags_unreadable_table(office):
    store = office(**NIGHTLY_INPUT_TABLES)
    notices.summarize_operations(store, run_date=TODAY - timedelta(days=1))
    notices.summarize_operations(store, run_date=TODAY)
    # The file is deliberately corrupted for the test.
    (Path(store.root).with_name("snapshot") / "drivers.parquet").write_text(
        "not Parquet"
    )

    summary_df = notices.summarize_operations(store, run_date=TODAY)

    assert values(summary_df, "section") == ["billing"] * 3 + ["orders"] * 2 + [
        "unavailable"
    ]
    assert values(
        store["operations_summaries"].groupBy("run_date").count(), "count"
    ) == [7, 6]


@pytest.mark.parametrize("with_items", [False, True])
def test_order_archiving_is_atomic_and_idempotent(office, with_items):
    orders = [
        {"status": "Delivered"},
        {"status": "Failed"},
        {"status": "Cancelled", "order_date": ago(days=10)},
    ]
    store = office(freight_orders=orders, order_items=[{}, {"order_id": 2}])
    options = {"as_of": NOW, "days_old": 10, "with_items": with_items}

    assert (
        housekeeping.archive_orders(store, **options, dry_run=True).tally.rows_affected
        == 1
    )
    with crash_at_commit():
        housekeeping.archive_orders(store, **options)
    assert "orders_archive" not in store
    archived_counts = [
        housekeeping.archive_orders(store, **options).tally.rows_affected
        for _ in range(2)
    ]

    assert archived_counts == [1, 0]
    assert values(store["orders_archive"], "order_id") == [1]
    assert values(store["freight_orders"], "order_id") == [2, 3]
    assert values(store["order_items"], "item_id") == ([2] if with_items else [1, 2])


def test_integrity_repair_is_idempotent(office):
    store = office(
        freight_orders=[{}],
        order_items=[{}, {"order_id": 2}],
        drivers=[{"terminated_date": NOW}],
        vehicles=[{"status": "InUse", "assigned_driver_id": 1}] * 2,
        shipments=[{}],
    )
    initial_state = collect_tables(store)
    preview = housekeeping.repair_integrity(store, dry_run=True)
    assert collect_tables(store) == initial_state

    assert housekeeping.repair_integrity(store).tally == preview.tally
    assert preview.tally.counts == {
        "orphan_item": 1,
        "terminated_driver": 1,
        "idle_vehicle": 1,
    }
    assert values(store["order_items"], "item_id") == [1]
    assert values(store["drivers"], "status") == ["Terminated"]
    assert values(store["vehicles"], "status", "assigned_driver_id") == [
        ("InUse", 1),
        ("Available", None),
    ]
    assert housekeeping.repair_integrity(store).tally.rows_affected == 0


def test_summary_propagates_non_read_errors(office):
    store = office(payments=[{"payment_date": NOW, "amount": 9 * 10**14}] * 2)
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        notices.summarize_operations(store, run_date=TODAY)
    assert "operations_summaries" not in store
