"""Linear models fitted with MLlib, stored in warehouse tables and scored with column expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from haulbook.plans.runs import create_single_row_df
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Transaction

INTERCEPT = "intercept"

# Aggregation order is nondeterministic. Rounding removes the floating-point noise, so reruns store the same model.
WEIGHT_DECIMALS = 6

Features = Mapping[str, Column]
Weights = Mapping[str, float]


def fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Features,
    label: Column,
) -> Weights:
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
    )
    weights = zip(
        [INTERCEPT, *features], [model.intercept, *model.coefficients.toArray()]
    )
    return {name: round(float(weight), WEIGHT_DECIMALS) for name, weight in weights}


def store_weights(tx: Transaction, model_name: str, weights: Weights) -> None:
    tx.replace(
        f"{model_name}_weights",
        create_single_row_df(
            tx.spark, **{name: lit(weight) for name, weight in weights.items()}
        ),
    )


def score_with_stored_weights(
    tables: Tables, model_name: str, features: Features
) -> Column:
    """Return the intercept plus the weighted sum of the features, using the stored weights."""
    weights = tables[f"{model_name}_weights"].first().asDict()
    intercept = lit(weights.pop(INTERCEPT))
    return sum(
        (features[name].cast("double") * weight for name, weight in weights.items()),
        intercept,
    )
