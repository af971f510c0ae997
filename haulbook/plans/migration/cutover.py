"""Parity checks between the new event-driven calculations and the legacy ones, run before cutover."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
)

from haulbook import codes
from haulbook.functions.clock import MICROS_PER_SECOND, as_date, epoch_micros
from haulbook.functions.columns import is_true
from haulbook.functions.money import to_money
from haulbook.operators.joins import lookup_join
from haulbook.operators.scratch import materialize
from haulbook.plans.billing.balances import (
    compute_ledger_balances,
    compute_open_balances,
)
from haulbook.plans.reports.history import parse_status_log
from haulbook.plans.runs import Verdict, record_cutover_check
from haulbook.sources.events import cascading_events, valid_events
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

BALANCE_TOLERANCE = Decimal("0.01")
CONFIRMATION_SECONDS = 2
MIN_STATUS_UPDATES = 1_000
DAILY_STATUS_UPDATES = "daily_status_updates"


def reconcile_balances(store: Warehouse) -> Verdict:
    """Reconcile ledger balances (invoices less payments) with open invoice balances. All must match."""
    with store.transaction() as tx:
        balances = compute_ledger_balances(tx["invoices"], tx["payments"]).join(
            compute_open_balances(tx["invoices"]), "customer_id"
        )
        difference = to_money(col("balance") - col("open_balance"))
        comparison_df = balances.select(
            "customer_id",
            col("balance").alias("ledger_balance"),
            "open_balance",
            difference.alias("difference"),
            (F.abs(difference) > BALANCE_TOLERANCE).alias("beyond_tolerance"),
        )
        discrepancies = tx.replace(
            "balance_discrepancies", comparison_df.where(col("difference") != 0)
        )
        customer_count = tx["invoices"].select("customer_id").distinct().count()
        return record_cutover_check(
            tx, "balances", discrepancies.rows(), customer_count
        )


def compare_order_statuses(store: Warehouse) -> Verdict:
    """Check that each shipment event has a matching order status in the audit log within two seconds."""
    with store.transaction() as tx:
        updates = materialize(_match_updates_to_audit_log(tx))
        divergences = tx.replace(
            "status_divergences", updates.where(~col("confirmed")).drop("confirmed")
        )
        daily_counts = updates.groupBy(
            as_date("event_time").alias("event_day"), "new_status"
        ).agg(
            count("*").alias("updates"),
            count_if(~col("confirmed")).alias("divergences"),
        )
        tx.replace(DAILY_STATUS_UPDATES, daily_counts, ["event_day", "new_status"])
        return record_cutover_check(
            tx,
            "order_statuses",
            divergences.rows(),
            updates.count(),
            MIN_STATUS_UPDATES,
        )


def compare_daily_reports(store: Warehouse) -> Verdict:
    """Compare daily counts from the shipments table with the same counts rebuilt from events."""
    with store.transaction() as tx:
        legacy_shipments = tx["shipments"].select(
            lit("legacy").alias("side"), "assigned_date", "status"
        )
        counts = materialize(
            _daily_counts(legacy_shipments.unionByName(_shipments_from_events(tx)))
        )
        mismatched_counts = counts.where(col("legacy_count") != col("event_count"))
        differences = tx.replace(
            "report_differences", mismatched_counts, ["report_date", "metric"]
        )
        return record_cutover_check(
            tx, "daily_reports", differences.rows(), counts.count()
        )


def _match_updates_to_audit_log(tables: Tables) -> DataFrame:
    """Flag each update that has an audit row within the time tolerance, avoiding a pairwise range join.

    Each audit row covers an interval around its timestamp. Buckets are as wide as that interval, so it
    overlaps the end of one bucket and the start of the next. Any number of audit rows can therefore be
    aggregated into two bounds per bucket.
    """
    tolerance_micros = CONFIRMATION_SECONDS * MICROS_PER_SECOND
    join_keys = ["order_id", "new_status", "bucket"]
    time_micros = col("time")
    bucket = time_micros - pmod(time_micros, lit(2 * tolerance_micros))

    logged_at = epoch_micros("changed_date")
    endpoint = posexplode(
        array(logged_at - tolerance_micros, logged_at + tolerance_micros)
    ).alias("is_end", "time")
    endpoints_df = parse_status_log(tables).select(
        "order_id", col("status").alias("new_status"), endpoint
    )
    bucket_bounds = (
        endpoints_df.withColumn("bucket", bucket)
        .groupBy(*join_keys)
        .agg(
            F.min(when(col("is_end") == 0, time_micros)).alias("covered_from"),
            F.max(when(col("is_end") == 1, time_micros)).alias("covered_until"),
        )
    )
    event_cols = ["event_id", "order_id", "shipment_id", "new_status", "event_time"]
    updates = cascading_events(tables["bus_events"]).select(*event_cols).distinct()
    bucketed_updates = updates.withColumn(
        "time", epoch_micros("event_time")
    ).withColumn("bucket", bucket)
    is_confirmed = is_true(
        (time_micros >= col("covered_from")) | (time_micros <= col("covered_until"))
    )
    return lookup_join(bucketed_updates, bucket_bounds, join_keys).select(
        *event_cols, is_confirmed.alias("confirmed")
    )


def _shipments_from_events(tables: Tables) -> DataFrame:
    by_shipment = valid_events(tables["bus_events"], "ShipmentStatusChanged").groupBy(
        "shipment_id"
    )
    shipments = by_shipment.agg(
        F.min(when(col("new_status") == "Assigned", col("event_time"))).alias(
            "assigned_date"
        ),
        max_by("new_status", struct("event_time", "event_id")).alias("status"),
    )
    return shipments.select(
        lit("event").alias("side"), "assigned_date", "status"
    ).dropna()


def _daily_counts(shipments: DataFrame) -> DataFrame:
    status = col("status")
    is_terminal = status.isin(codes.TERMINAL_STATUSES)
    is_active = status.isin(codes.ACTIVE_SHIPMENT_STATUSES)
    status_metric = when(is_terminal, lower(status)).when(is_active, "still_active")
    metric = explode(array(lit("total"), status_metric))
    exploded_df = shipments.select(
        "side", as_date("assigned_date").alias("report_date"), metric.alias("metric")
    ).dropna()
    count_exprs = (
        count_if(col("side") == side).alias(f"{side}_count")
        for side in ("legacy", "event")
    )
    return exploded_df.groupBy("report_date", "metric").agg(*count_exprs)
