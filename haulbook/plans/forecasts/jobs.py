"""Train models on deliveries before a cutoff date and evaluate them on shipments from that date onward."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, log

from haulbook.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from haulbook.operators.scratch import materialize
from haulbook.plans.forecasts import durations
from haulbook.plans.forecasts.linear import (
    INTERCEPT,
    Features,
    fit,
    store_weights,
    score_with_stored_weights,
)
from haulbook.plans.reports.shipments import (
    is_delivered,
    baseline_transit_hours,
    shipments_with_orders,
)
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

TRANSIT_MODEL = "transit_time"
LEAD_TIME_MODEL = "lead_time"
LATENESS_MODEL = "lateness"


def train_transit_times(store: Warehouse, *, cutoff: date) -> DataFrame:
    """Train the transit time model, store model and baseline test errors, and return the test predictions."""
    with store.transaction() as tx:
        deliveries = _get_deliveries(tx, "start_time").where(col("minutes") > 0)
        trips = materialize(
            deliveries.withColumn("rule_minutes", baseline_transit_hours() * 60)
        )
        durations.train_duration_model(
            tx,
            TRANSIT_MODEL,
            trips.where(col("actual_delivery_time") < timestamp_literal(cutoff)),
        )

        predictions = predict_transit_times(
            tx, trips.where(col("departure") >= timestamp_literal(cutoff))
        )
        actual_minutes = col("minutes").alias("actual_minutes")
        test_results = predictions.select(
            "shipment_id", actual_minutes, "rule_minutes", "predicted_minutes"
        )
        test_results = tx.replace(f"{TRANSIT_MODEL}_tests", test_results).rows()
        error_metrics = test_results.agg(
            count("*").alias("shipments"),
            avg(F.abs(col("predicted_minutes") - col("actual_minutes"))).alias(
                "model_error_minutes"
            ),
            avg(F.abs(col("rule_minutes") - col("actual_minutes"))).alias(
                "rule_error_minutes"
            ),
        )
        tx.replace(f"{TRANSIT_MODEL}_quality", error_metrics)
    return test_results


def predict_transit_times(tables: Tables, trips: DataFrame) -> DataFrame:
    """Add `predicted_minutes` using the stored model. `departure` must be the trip's start time."""
    predictions = durations.with_expected_minutes(tables, TRANSIT_MODEL, trips)
    return predictions.withColumnRenamed("expected_minutes", "predicted_minutes")


def train_late_risk(store: Warehouse, *, cutoff: date) -> DataFrame:
    """Train the late delivery model, store its evaluation metrics, and return the test predictions.

    The only feature is based on the ratio of the time remaining at assignment to the expected lead time
    (assignment to delivery). The lead time model is trained first; a logistic regression then maps the
    ratio to the probability of missing the required date.
    """
    with store.transaction() as tx:
        deliveries = _get_deliveries(tx, "assigned_date").dropna(
            subset=["minutes", "required_date"]
        )
        shipments = materialize(
            deliveries.withColumn(
                "was_late", col("actual_delivery_time") > col("required_date")
            )
        )
        train_df = shipments.where(
            col("actual_delivery_time") < timestamp_literal(cutoff)
        )
        durations.train_duration_model(
            tx, LEAD_TIME_MODEL, train_df.where(col("minutes") > 0)
        )
        weights = {INTERCEPT: 0.0}
        if _has_both_classes(train_df):
            lead_times = durations.with_expected_minutes(tx, LEAD_TIME_MODEL, train_df)
            weights = fit(
                LogisticRegression(regParam=0.0001),
                lead_times,
                _build_risk_features(),
                col("was_late"),
            )
        store_weights(tx, LATENESS_MODEL, weights)

        predictions = score_late_risk(
            tx, shipments.where(col("departure") >= timestamp_literal(cutoff))
        )
        test_results = tx.replace(
            f"{LATENESS_MODEL}_tests",
            predictions.select("shipment_id", "was_late", "late_probability"),
        )
        tx.replace(
            f"{LATENESS_MODEL}_quality", _evaluate_risk_model(test_results.rows())
        )
    return test_results.rows()


def score_late_risk(tables: Tables, trips: DataFrame) -> DataFrame:
    """Add `late_probability` using the stored models. `departure` must be the trip's assignment time."""
    log_odds = score_with_stored_weights(tables, LATENESS_MODEL, _build_risk_features())
    lead_times = durations.with_expected_minutes(tables, LEAD_TIME_MODEL, trips)
    return lead_times.withColumn("late_probability", 1 / (1 + exp(-log_odds)))


def _elapsed_minutes(start_col: str, end_col: str) -> Column:
    return micros_between(start_col, end_col) / (60 * MICROS_PER_SECOND)


def _get_deliveries(tables: Tables, departure_col: str) -> DataFrame:
    delivered = shipments_with_orders(tables).where(is_delivered())
    return delivered.select(
        "shipment_id",
        *durations.TRIP_FIELDS,
        "required_date",
        "actual_delivery_time",
        col(departure_col).alias("departure"),
        _elapsed_minutes(departure_col, "actual_delivery_time").alias("minutes"),
    )


def _build_risk_features() -> Features:
    # Clip the ratio to [0.1, 10]; outside that range the outcome is effectively certain.
    ratio = _elapsed_minutes("departure", "required_date") / col("expected_minutes")
    return {"headroom": log(least(greatest(ratio, lit(0.1)), lit(10.0)))}


def _has_both_classes(shipments: DataFrame) -> bool:
    return shipments.select("was_late").distinct().count() == 2


def _evaluate_risk_model(predictions: DataFrame) -> DataFrame:
    labelled_df = predictions.withColumn("label", col("was_late").cast("double"))
    auc = None
    if _has_both_classes(predictions):
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="late_probability"
        ).evaluate(labelled_df)
    return labelled_df.agg(
        count("*").alias("shipments"),
        lit(auc).cast("double").alias("area_under_curve"),
        avg("late_probability").alias("mean_probability"),
        avg("label").alias("share_late"),
    )
