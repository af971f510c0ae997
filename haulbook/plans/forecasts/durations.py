"""Trip duration regression model.

Delays are multiplicative, so log duration in minutes is regressed on distance, load and departure
hour. Training also produces two lookup tables: the average distance per lane (city pair), used to
impute missing distances, and a per-driver effect (`pace`). Both are applied with joins, so the
model scales to any number of drivers.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    zeroifnull,
)

from haulbook.plans.forecasts.linear import (
    INTERCEPT,
    Features,
    fit,
    store_weights,
    score_with_stored_weights,
)
from haulbook.plans.reports.shipments import HOURS_FOR_UNKNOWN_DISTANCE
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Transaction

LANE_KEYS = ["pickup_city", "delivery_city"]
TRIP_FIELDS = [
    "driver_id",
    "estimated_miles",
    "total_weight",
    "priority",
    "is_hazmat",
    *LANE_KEYS,
]

# Approximate loading and unloading time as an equivalent driving distance, to keep short-trip estimates realistic.
HANDLING_MILES = 20

# Pseudo-count that shrinks each driver's pace toward zero, to avoid overfitting drivers with few trips.
PACE_PRIOR_TRIPS = 5


def train_duration_model(tx: Transaction, model_name: str, trips: DataFrame) -> None:
    """Fit and store a duration model. `trips` must contain TRIP_FIELDS, `departure` and the actual `minutes`."""
    lanes = trips.groupBy(*LANE_KEYS).agg(
        avg(col("estimated_miles").cast("decimal(10,0)")).alias("lane_miles")
    )
    tx.replace(f"{model_name}_lanes", lanes.dropna(), LANE_KEYS)
    trips = _with_lane_miles(tx, model_name, trips)
    features = _build_features()
    log_minutes = log("minutes")
    if trips.isEmpty():
        weights = {INTERCEPT: math.log(HOURS_FOR_UNKNOWN_DISTANCE * 60)}
    else:
        weights = fit(LinearRegression(regParam=0.001), trips, features, log_minutes)
    store_weights(tx, model_name, weights)

    residual = (log_minutes - score_with_stored_weights(tx, model_name, features)).cast(
        "decimal(18,9)"
    )
    pace = F.sum(residual).cast("double") / (count("*") + PACE_PRIOR_TRIPS)
    tx.replace(
        f"{model_name}_paces", trips.groupBy("driver_id").agg(pace.alias("pace"))
    )


def with_expected_minutes(
    tables: Tables, model_name: str, trips: DataFrame
) -> DataFrame:
    """Add the stored model's prediction as `expected_minutes`, clamped between one second and one year."""
    enriched = _with_lane_miles(tables, model_name, trips).join(
        tables[f"{model_name}_paces"], "driver_id", "left"
    )
    minutes = exp(
        score_with_stored_weights(tables, model_name, _build_features())
        + zeroifnull("pace")
    )
    clamped_minutes = least(greatest(minutes, lit(1 / 60)), lit(365 * 24 * 60.0))
    return enriched.select(
        *trips.columns, F.round(clamped_minutes, 6).alias("expected_minutes")
    )


def _with_lane_miles(tables: Tables, model_name: str, trips: DataFrame) -> DataFrame:
    return trips.join(tables[f"{model_name}_lanes"], LANE_KEYS, "left")


def _build_features() -> Features:
    miles = coalesce("estimated_miles", "lane_miles").cast("double")
    log_distance = log1p(greatest(miles, lit(0)) / HANDLING_MILES)
    log_load = log1p(greatest("total_weight", lit(0)))
    departure_hour = F.hour("departure")
    return {
        "distance": log_distance,
        "distance_squared": log_distance * log_distance,
        "distance_unknown": miles.isNull(),
        "load": log_load,
        "load_squared": log_load * log_load,
        "high_priority": col("priority") == "H",
        "urgent": col("priority") == "U",
        "hazmat": col("is_hazmat"),
        **{f"hour_{hour}": departure_hour == hour for hour in range(1, 24)},
    }
