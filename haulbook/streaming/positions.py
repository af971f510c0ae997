"""Driver position tracking from location reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from haulbook.operators.scratch import materialize
from haulbook.plans.dispatch.fleet import validate_location_reports, store_positions
from haulbook.plans.requests import (
    ARRIVAL_ORDER_COLUMNS,
    REJECTED_REQUESTS,
    get_distinct_requests,
    record_rejections,
)
from haulbook.plans.totals import upsert_aggregates
from haulbook.sources.warehouse import Transaction

POSITION_HISTORY = "position_history"
LATEST_POSITIONS = "latest_fixes"


def track_drivers(tx: Transaction, requests: DataFrame) -> None:
    """Store all valid GPS positions and update each driver with the latest, unless a newer one is already stored."""
    validated = materialize(
        validate_location_reports(
            tx,
            get_distinct_requests(
                requests, "driver_location", "kind", "driver_id", "gps.*"
            ),
        )
    )
    is_valid = col("outcome") == "stored"
    record_rejections(tx, tx.unseen(REJECTED_REQUESTS, validated.where(~is_valid)))

    new_positions = tx.append_unseen(
        POSITION_HISTORY, validated.where(is_valid).drop("kind", "outcome")
    ).rows()
    deltas = new_positions.select(
        "driver_id",
        struct(*ARRIVAL_ORDER_COLUMNS, "lat", "lng").alias("fix"),
        lit(1).alias("fixes"),
    )
    latest_positions = upsert_aggregates(
        tx, LATEST_POSITIONS, deltas, "driver_id", fix=F.max, fixes=F.sum
    )
    store_positions(tx, latest_positions.select("driver_id", "fix.*"))
