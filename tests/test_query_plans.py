"""Tests for Spark physical plans: scans, shuffles and disallowed operators."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number

from haulbook import Catalog, Snapshot
from haulbook.operators.scratch import materialize
from haulbook.plans.pricing.rates import explain_prices
from haulbook.plans.reports import queries, revenue, shipments
from haulbook.sources.catalog import publish_reporting_copy
from haulbook.sources.events import valid_events
from tests.support.plans import (
    assert_scalable_plan,
    only_scalable_writes,
    get_physical_plan,
)
from tests.support.results import assert_same_rows, settings
from tests.support.snapshots import NOW


@pytest.fixture
def large_snapshot(spark, sample_data):
    """Yield the sample snapshot with automatic broadcast joins disabled to simulate large tables."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 10_000,
    }
    with settings(spark, no_broadcast_conf):
        yield Snapshot(spark, sample_data / "sf0.001")


def test_pricing_shuffles_only_for_customer_join(large_snapshot):
    plan = get_physical_plan(explain_prices(large_snapshot, as_of=NOW))
    orders_plan, rate_card_plan = plan.split("BroadcastExchange")
    assert re.findall(r"Exchange hashpartitioning\((\w+)", orders_plan) == [
        "customer_id",
        "customer_id",
    ]
    assert re.findall(r"(\w+)\.parquet", rate_card_plan) == ["pricing_rules"]
    assert "special_instructions" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(large_snapshot):
    scan = get_physical_plan(
        revenue.revenue_by_period(large_snapshot, end=NOW, customer_id=7)
    ).split("FileScan")[1]
    assert "EqualTo(customer_id,7)" in scan
    assert "GreaterThanOrEqual(invoice_date,2025-03-30T23:30)" in scan
    assert "due_date" not in scan


def test_bucketed_tables_avoid_shuffle_on_order_id_join(
    spark, large_snapshot, tmp_path
):
    publish_reporting_copy(
        large_snapshot, database="reporting", folder=str(tmp_path / "copy"), buckets=3
    )

    unbucketed_df, bucketed_df = (
        shipments.daily_summary(tables)
        for tables in (large_snapshot, Catalog(spark, "reporting"))
    )

    assert "hashpartitioning(order_id" in get_physical_plan(unbucketed_df)
    assert "hashpartitioning(order_id" not in get_physical_plan(bucketed_df)
    assert_same_rows(bucketed_df.collect(), unbucketed_df.collect())


def test_json_payload_is_parsed_once(large_snapshot):
    events_df = valid_events(large_snapshot["bus_events"], "OrderCreated").select(
        "event_time", "new_status"
    )
    assert get_physical_plan(events_df).count("from_json") == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.available_drivers,
        queries.driver_schedule,
        queries.driver_scorecard,
        queries.operations_dashboard,
    ],
)
def test_grids_and_global_aggregates_avoid_cross_joins(spark, large_snapshot, query):
    df = query(spark, large_snapshot.folder)
    assert_scalable_plan(df)
    assert "EvalPython" not in get_physical_plan(df)


def test_write_check_rejects_unscalable_plans(spark):
    ids_df = spark.range(10)
    numbered_df = ids_df.withColumn(
        "place", row_number().over(Window.orderBy(desc("id")))
    )
    for df in (
        numbered_df,
        ids_df.join(ids_df.toDF("other"), col("id") < col("other")),
    ):
        with only_scalable_writes(), pytest.raises(
            AssertionError, match="does not scale"
        ):
            materialize(df)
