"""Merge ordered status changes into the shipments table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2, struct, when

from haulbook import codes
from haulbook.functions.text import concat_non_null
from haulbook.plans.requests import (
    ARRIVAL_ORDER_COLUMNS,
    concat_by_arrival,
    last_non_null_by_arrival,
)
from haulbook.sources.warehouse import Transaction

NOTE_SEPARATOR = " | "


def as_shipment_changes(
    requests: DataFrame,
    *,
    driver_note: Column | None = None,
    miles_logged: Column | None = None,
    pod_path: Column | None = None,
    ends_trip: Column | None = None,
) -> DataFrame:
    """Normalize requests that set a shipment's `new_status` to the schema `store_shipment_changes` expects.

    `notes` is used as the failure reason. By default, any terminal status ends the trip.
    """
    return requests.select(
        "shipment_id",
        *ARRIVAL_ORDER_COLUMNS,
        "new_status",
        col("notes").alias("reason"),
        lit(driver_note).cast("string").alias("driver_note"),
        lit(miles_logged).cast("int").alias("miles_logged"),
        lit(pod_path).cast("string").alias("pod_path"),
        (
            col("new_status").isin(codes.TERMINAL_STATUSES)
            if ends_trip is None
            else ends_trip
        ).alias("ends_trip"),
    )


def store_shipment_changes(tx: Transaction, changes: DataFrame) -> None:
    """Update shipments using one aggregate per column, which is equivalent to applying the changes sequentially."""
    status = col("new_status")
    requested_at = col("requested_at")
    overwrite_aggs = {
        "actual_pickup_time": F.max(when(status == "PickedUp", requested_at)),
        "actual_delivery_time": F.max(when(status == "Delivered", requested_at)),
        "end_time": F.max(when(col("ends_trip"), requested_at)),
        "miles_logged": last_non_null_by_arrival("miles_logged"),
        "proof_of_delivery_path": last_non_null_by_arrival("pod_path"),
    }
    shipment_updates = changes.groupBy("shipment_id").agg(
        last_non_null_by_arrival(status).alias("status"),
        F.min(when(status == "InTransit", requested_at)).alias("start_time"),
        last_non_null_by_arrival(when(status == "Failed", struct("reason"))).alias(
            "failure"
        ),
        concat_by_arrival("driver_note", NOTE_SEPARATOR).alias("driver_notes"),
        *(agg_expr.alias(name) for name, agg_expr in overwrite_aggs.items()),
    )
    tx.update(
        "shipments",
        shipment_updates,
        start_time=coalesce("start_time", "new.start_time"),
        failure_reason=nvl2(
            col("new.failure"), col("new.failure.reason"), col("failure_reason")
        ),
        driver_notes=concat_non_null(
            NOTE_SEPARATOR, "driver_notes", "new.driver_notes"
        ),
        **{name: coalesce(f"new.{name}", name) for name in overwrite_aggs},
    )


def as_new_shipments(accepted_requests: DataFrame) -> DataFrame:
    """Build shipment rows from accepted requests that have been assigned a `shipment_id`."""
    return accepted_requests.select(
        "shipment_id",
        "order_id",
        "driver_id",
        "vehicle_id",
        col("requested_at").alias("assigned_date"),
        lit("Assigned").alias("status"),
    )
