"""Evaluate the forecast models on held-out shipments."""

import math
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from haulbook import Warehouse
from haulbook.functions.clock import timestamp_literal, add_interval
from haulbook.plans.forecasts import jobs, queries
from tests.support.results import values
from tests.support.snapshots import NOW

CUTOFF = date(2025, 8, 1)


def make_delivery(start, minutes):
    timestamps = {
        "assigned_date": start,
        "start_time": start,
        "actual_delivery_time": start + timedelta(minutes=minutes),
    }
    return {"status": "Delivered"} | timestamps


def test_transit_time_model_outperforms_rule_based_baseline(spark, sample_data):
    rows = queries.transit_time_model(spark, sample_data / "sf0.01").collect()
    model_mae = fmean(abs(row.predicted_minutes - row.actual_minutes) for row in rows)
    baseline_mae = fmean(abs(row.rule_minutes - row.actual_minutes) for row in rows)
    assert len(rows) >= 200
    assert model_mae < 0.65 * baseline_mae


def test_late_risk_model_has_high_auc_and_is_calibrated(spark, sample_data):
    store = Warehouse.scratch(spark, sample_data / "sf0.01")
    rows = jobs.train_late_risk(store, cutoff=CUTOFF).collect()
    late_scores, on_time_scores = (
        [row.late_probability for row in rows if row.was_late is label]
        for label in (True, False)
    )
    auc = fmean(
        (positive > negative) + (positive == negative) / 2
        for positive in late_scores
        for negative in on_time_scores
    )
    assert auc > 0.9
    assert fmean(late_scores + on_time_scores) == pytest.approx(
        len(late_scores) / len(rows), abs=0.05
    )
    assert store["lateness_quality"].first().area_under_curve == pytest.approx(
        auc, abs=0.001
    )


def test_falls_back_to_defaults_with_insufficient_training_data(office):
    orders = [{"required_date": NOW}]
    no_history_store = office(freight_orders=orders, shipments=[make_delivery(NOW, 30)])
    assert values(
        jobs.train_transit_times(no_history_store, cutoff=CUTOFF), "predicted_minutes"
    ) == [120]

    single_sample_store = office(
        freight_orders=orders,
        shipments=[make_delivery(datetime(2025, 7, 1), 45), make_delivery(NOW, 30)],
    )
    assert values(
        jobs.train_transit_times(single_sample_store, cutoff=CUTOFF),
        "predicted_minutes",
    ) == [pytest.approx(45)]
    assert values(
        jobs.train_late_risk(single_sample_store, cutoff=CUTOFF), "late_probability"
    ) == [0.5]
