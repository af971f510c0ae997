"""Tests that streaming output is independent of message order, batching, and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulbook import Snapshot, Warehouse
from haulbook.commands import STREAMS
from haulbook.plans.outboxes import outbox_messages
from haulbook.streaming import billing, ingest, monitoring, orders, positions, traffic
from haulbook.streaming.consumer import process_available, start, start_job
from tests.support.results import crash_at_commit, values
from tests.support.snapshots import (
    NEXT_MORNING,
    NOW,
    ago,
    to_arrow_table,
    make_requests,
    make_status_event,
)

# Output tables that each consumer maintains for downstream readers.
CONSUMER_OUTPUT_TABLES = {
    ingest.ingest_events: ["events", "dead_letters"],
    ingest.divert_bad_events: ["dead_letters"],
    orders.follow_shipments: [
        "freight_orders",
        "latest_shipment_events",
        "dead_letters",
    ],
    orders.enforce_status_rules: ["order_states", "rejected_order_events"],
    billing.project_balances: ["projected_balances", "waiting_payments"],
    positions.track_drivers: [
        "drivers",
        "latest_fixes",
        "position_history",
        "rejected_requests",
    ],
    monitoring.count_daily_shipments: ["daily_shipments"],
    monitoring.measure_freshness: ["feed_freshness", "feed_freshness_alerts"],
    monitoring.measure_propagation: ["status_propagation"],
    traffic.count_traffic: ["hourly_traffic"],
}


def get_feed_path(store):
    return Path(store.root).with_name("feed")


def write_feed_files(store, **tables):
    """Atomically add one Parquet file per table to the feed directory."""
    for name, rows in tables.items():
        table_dir = get_feed_path(store) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_arrow_table(name, rows), table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )


def build_input_stream(consumer, store):
    tables, prepare = STREAMS[consumer]
    streams = [
        Snapshot(store.spark, get_feed_path(store)).stream(name, files_per_batch=1)
        for name in tables
    ]
    return prepare(*streams) if prepare else streams[0]


def consume(consumer, store, **tables):
    write_feed_files(store, **tables)
    process_available(store, consumer, build_input_stream(consumer, store))


def test_delivery_is_invoiced_exactly_once_despite_late_duplicates(office):
    store = office(
        freight_customers=[{}],
        freight_orders=[{"total_cost": 70}, {"total_cost": 5}, {"customer_id": 9}],
    )

    def make_event(event_id, order_id, timestamp):
        return make_status_event(
            "Delivered",
            timestamp,
            event_id=event_id,
            order_id=order_id,
            event_type="OrderStatusChanged",
        )

    first_batch = [make_event(1, 1, ago(days=400)), make_event(2, 3, NOW)]
    consume(billing.invoice_on_delivery, store, bus_events=first_batch)
    with crash_at_commit():
        consume(
            billing.invoice_on_delivery,
            store,
            bus_events=[*first_batch, make_event(3, 1, NOW), make_event(4, 2, NOW)],
        )
    consume(billing.invoice_on_delivery, store)

    assert values(store["invoices"], "order_id", "due_date") == [
        (1, ago(days=370)),
        (2, ago(days=-30)),
    ]
    assert values(store["freight_customers"], "current_balance") == [75]
    assert values(store["dead_letters"], "event_id", "reason") == [
        (2, "unknown_order_or_customer")
    ]
    assert values(store["dead_letter_depth"], "depth", "alert") == [(1, True)]


def test_dead_letter_can_be_replayed_once_order_exists(office):
    store = office()
    consume(
        orders.follow_shipments, store, bus_events=[make_status_event("InTransit", NOW)]
    )
    assert values(store["dead_letter_depth"], "depth", "alert") == [(1, True)]
    with store.transaction() as tx:
        tx.append("freight_orders", office(freight_orders=[{}])["freight_orders"])

    dead_letters_df = ingest.dismiss_dead_letters(store, reason="unknown_order").drop(
        "rejected_by", "reason"
    )
    consume(
        orders.follow_shipments,
        store,
        bus_events=[row.asDict() for row in dead_letters_df.collect()],
    )

    assert values(store["freight_orders"], "status") == ["InTransit"]
    assert values(store["dead_letter_depth"], "depth", "alert") == [(0, False)]


def test_late_event_makes_rejected_transition_valid(office):
    store = office()
    picked_up = make_status_event(
        "PickedUp", NOW, event_id=2, event_type="OrderStatusChanged"
    )
    assigned = make_status_event(
        "Assigned", ago(days=9), event_id=1, event_type="OrderStatusChanged"
    )

    consume(orders.enforce_status_rules, store, bus_events=[picked_up])
    assert values(store["rejected_order_events"], "status_before", "new_status") == [
        ("Pending", "PickedUp")
    ]

    write_feed_files(store, bus_events=[])
    consume(orders.enforce_status_rules, store, bus_events=[assigned])
    assert store["order_states"].collect() == [(1, "PickedUp", 2, 0, None, (NOW, 2))]
    assert store["rejected_order_events"].isEmpty()


def test_running_stream_picks_up_new_files(office):
    store = office(drivers=[{}, {"last_location_update": ago(days=-9)}])
    write_feed_files(store, write_requests=[])
    query = start(
        store,
        positions.track_drivers,
        build_input_stream(positions.track_drivers, store),
        every="1 second",
    )
    try:
        gps_fixes = (
            {"driver_id": driver_id, "gps": {"lat": 0, "lng": 0}}
            for driver_id in (1, 2)
        )
        write_feed_files(
            store, write_requests=make_requests("driver_location", *gps_fixes)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store["drivers"], "last_known_lat", "last_location_update") == [
        (0, NEXT_MORNING),
        (None, ago(days=-9)),
    ]


def test_traffic_counts_each_event_once_regardless_of_timestamp_and_arrival_order(
    office,
):
    store = office()
    old = {"event_id": 1, "published_at": ago(days=9)}
    new = make_status_event("Failed", NOW, event_id=2)
    write_feed_files(
        store, bus_events=[{"event_id": 4, "published_at": datetime(9000, 1, 1, 0, 5)}]
    )
    consume(traffic.count_traffic, store, bus_events=[new])
    write_feed_files(store, bus_events=[new, new | {"event_id": 3}, old, old])
    consume(
        traffic.count_traffic,
        store,
        bus_events=[old, {"event_id": 5, "published_at": datetime(1969, 7, 1, 3, 9)}],
    )
    assert sorted(store["hourly_traffic"].collect()) == [
        (datetime(1969, 7, 1, 3), "Other", 1, 1),
        (ago(days=9, minutes=30), "Other", 1, 1),
        (ago(minutes=30), "ShipmentStatusChanged", 2, 0),
        (datetime(9000, 1, 1), "Other", 1, 1),
    ]


def test_traffic_counts_all_sample_events_across_interleaved_files(office, sample_data):
    store = office()
    events = pq.read_table(sample_data / "sf0.01" / "bus_events.parquet").to_pylist()
    for part in range(4):
        write_feed_files(
            store,
            bus_events=[event for event in events if event["event_id"] % 4 == part],
        )
    consume(traffic.count_traffic, store)
    assert sum(values(store["hourly_traffic"], "events")) == len(
        {event["event_id"] for event in events}
    )


def test_follow_shipments_sets_last_modified_and_audits_each_status_change_once(office):
    store = office(freight_orders=[{"total_cost": 5}])
    picked_up = make_status_event("PickedUp", ago(hours=2), event_id=1)
    consume(orders.follow_shipments, store, bus_events=[picked_up])
    write_feed_files(
        store,
        bus_events=[picked_up, make_status_event("Failed", ago(hours=3), event_id=2)],
    )
    consume(
        orders.follow_shipments,
        store,
        bus_events=[make_status_event("PickedUp", NOW, event_id=3)],
    )
    assert values(
        store["freight_orders"], "status", "last_modified_date", "last_modified_by"
    ) == [("PickedUp", NOW, "system")]
    assert values(store["audit_log"], "old_values", "new_values", "changed_date") == [
        (
            "Status=Pending;TotalCost=5.00",
            "Status=PickedUp;TotalCost=5.00",
            ago(hours=2),
        )
    ]
    assert values(store["order_outbox"], "order_seq", "requested_at") == [
        (1, ago(hours=2))
    ]


@pytest.mark.parametrize("batches", [[[3, 0, 2, 1, 0]], [[0], [0, 1, 2, 3]]])
def test_backlog_writes_every_transition_to_audit_log_and_outbox(office, batches):
    store = office(freight_orders=[{"total_cost": 5}])
    statuses = ["PickedUp", "InTransit", "InTransit", "Delivered"]
    events = [
        make_status_event(status, ago(hours=4 - i), event_id=9 - i)
        for i, status in enumerate(statuses)
    ]
    for batch in batches:
        consume(orders.follow_shipments, store, bus_events=[events[i] for i in batch])
    audit_values = [
        f"Status={status};TotalCost=5.00"
        for status in ("Pending", "PickedUp", "InTransit", "Delivered")
    ]
    timestamps = [ago(hours=4), ago(hours=3), ago(hours=1)]
    audit_df = (
        store["audit_log"]
        .orderBy("log_id")
        .select("changed_date", "old_values", "new_values")
    )
    assert audit_df.collect() == list(zip(timestamps, audit_values, audit_values[1:]))
    assert values(store["order_outbox"], "order_seq", "requested_at") == list(
        enumerate(timestamps, start=1)
    )
    assert values(store["freight_orders"], "status", "last_modified_date") == [
        ("Delivered", timestamps[-1])
    ]


def test_delivered_shipment_is_invoiced_via_order_outbox(office):
    store = office(freight_customers=[{}], freight_orders=[{"total_cost": 70}])
    consume(
        orders.follow_shipments, store, bus_events=[make_status_event("Delivered", NOW)]
    )
    with store.transaction() as tx:
        billing.invoice_on_delivery(tx, outbox_messages(store))
    assert values(store["invoices"], "order_id", "total_amount") == [(1, 70)]


def test_stream_in_separate_warehouse_does_not_conflict_with_open_transaction(
    spark, office, tmp_path
):
    store = office()
    monitoring_store = Warehouse(spark, tmp_path / "monitor")
    with store.transaction() as tx:
        tx.append("numbers", spark.range(2))
        consume(
            monitoring.count_daily_shipments,
            monitoring_store,
            bus_events=[make_status_event("Failed", NOW)],
        )
    assert (store["numbers"].count(), monitoring_store["daily_shipments"].count()) == (
        2,
        1,
    )


def test_micro_batch_is_retried_on_write_conflict(spark, office):
    store = office()
    concurrent_writer = Warehouse(spark, store.root)

    def consume_with_conflict(tx, messages):
        monitoring.count_daily_shipments(tx, messages)
        if "numbers" not in concurrent_writer:
            with concurrent_writer.transaction() as concurrent_tx:
                concurrent_tx.append("numbers", spark.range(2))

    write_feed_files(store, bus_events=[make_status_event("Failed", NOW)])
    process_available(
        store,
        consume_with_conflict,
        build_input_stream(monitoring.count_daily_shipments, store),
    )

    assert values(store["daily_shipments"], "failed") == [1]
    assert store["numbers"].count() == 2


def test_aqe_is_enabled_in_micro_batches_for_skew_handling(office):
    store, aqe_settings = office(), []

    def record_aqe_setting(tx, messages):
        aqe_settings.append(
            messages.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    write_feed_files(store, bus_events=[{}])
    process_available(
        store, record_aqe_setting, build_input_stream(ingest.ingest_events, store)
    )
    assert aqe_settings == ["true"]
