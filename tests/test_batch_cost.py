"""Test that rows scanned per micro-batch scale with batch size, not history, even with a hot order in every batch."""

import uuid
from datetime import timedelta

import pytest

from haulbook.limits import IDS_PER_PARTITION, SMALL_TABLE_BYTES
from haulbook.streaming import billing, monitoring, orders
from tests.support.results import settings
from tests.support.snapshots import NOW, to_arrow_table, make_status_event

ORDERS_PER_BATCH = 20
PARTITION_SIZE = 60
HOT_ORDER = 1


def make_batch_messages(batch_id):
    """Build delivery events for new orders, plus the same total number for the hot order in an older partition."""
    first_order_id = PARTITION_SIZE + batch_id * ORDERS_PER_BATCH
    order_ids = [
        *range(first_order_id, first_order_id + ORDERS_PER_BATCH),
        *[HOT_ORDER] * ORDERS_PER_BATCH,
    ]
    events = [
        (order_id, event_type)
        for order_id in order_ids
        for event_type in ("ShipmentStatusChanged", "OrderStatusChanged")
    ]
    return [
        make_status_event(
            "Delivered",
            NOW + timedelta(minutes=event_id),
            event_id=event_id,
            order_id=order_id,
            event_type=event_type,
        )
        for event_id, (order_id, event_type) in enumerate(
            events, start=batch_id * len(events)
        )
    ]


def count_scanned_rows(store, consumer, batch_ids):
    """Insert the batches' orders, consume their messages as one micro-batch, and count the rows the consumer scans."""
    spark = store.spark
    sc = store.spark.sparkContext
    job_group = uuid.uuid4().hex
    messages = [
        message for batch_id in batch_ids for message in make_batch_messages(batch_id)
    ]
    order_rows = [
        {"order_id": order_id}
        for order_id in {message["order_id"] for message in messages}
    ]
    with store.transaction() as tx:
        tx.append_unseen(
            "freight_orders",
            spark.createDataFrame(to_arrow_table("freight_orders", order_rows)),
        )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with store.transaction() as tx:
            consumer(tx, spark.createDataFrame(to_arrow_table("bus_events", messages)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.mark.parametrize(
    "consumer",
    [
        billing.invoice_on_delivery,
        orders.follow_shipments,
        orders.enforce_status_rules,
        monitoring.measure_propagation,
    ],
)
def test_rows_scanned_per_batch_do_not_grow_with_history(spark, office, consumer):
    with settings(
        spark, {SMALL_TABLE_BYTES.key: 0, IDS_PER_PARTITION.key: PARTITION_SIZE}
    ):
        store = office(freight_customers=[{}])
        _, batch_2_count, _, batch_50_count = (
            count_scanned_rows(store, consumer, batch_ids)
            for batch_ids in ([1], [2], range(3, 50), [50])
        )
    assert 0 < batch_50_count <= 1.25 * batch_2_count
