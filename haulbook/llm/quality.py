"""Quality classification using regularised quadratic discriminant analysis on text statistics.

See Friedman, "Regularized Discriminant Analysis" (JASA, 1989). Each class is modelled as a Gaussian. Fitting needs
only sums and sums of products, which Spark aggregates over all labelled documents; scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from haulbook.llm.kernels.arrays import matrix_to_list_array
from haulbook.llm.kernels.text_statistics import STATISTICS, compute_text_statistics
from haulbook.llm.workers import make_text_udf
from haulbook.operators.joins import lookup_join

# Added to each variance so that a feature that was constant in training can still be scored.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Distribution of one class: its mean, inverse Cholesky factor of its covariance, and log-density constant."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        return self.log_weight - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from `moments[label]`, the per-class sum of the outer products of (1, features)."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        priors = (counts + 1) / (counts.sum() + 2)
        identity = np.eye(sums.shape[1])
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(np.zeros(len(identity)), identity, prior)
                    for prior in priors
                )
            )
        means = sums / counts[:, None]
        class_covs = (
            products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        blended_covs = (1 - pooling) * class_covs + pooling * pooled_cov
        covariances = (1 - shrinkage) * blended_covs + (
            shrinkage * pooled_cov + _MIN_VARIANCE
        ) * identity
        return cls(*map(Gaussian.of, means, covariances, priors))

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = compute_text_statistics(texts)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the classifier on the text of every document that has a `quality` of 0 or 1 in `labels`.

    Each class covariance is shrunk toward the pooled covariance by `pooling`, then toward the pooled diagonal by
    `shrinkage`. Multiple labels for a document are resolved by majority vote, and ties are dropped. Null ids and labels
    are ignored. If either class is missing, every text scores the smoothed prior of the good class: 0.5 without labels.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError(
            f"pooling and shrinkage must lie between 0 and 1; got {pooling}, {shrinkage}"
        )
    votes = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("vote"))
    )
    majority_labels = votes.where(col("vote") != 0.5).select(
        "doc_id", F.round("vote").cast("int").alias("label")
    )
    features_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    features = documents.select(
        "doc_id", features_udf(documents["text"]).alias("statistics")
    )
    labelled = lookup_join(features, majority_labels, "doc_id", "inner")
    return QualityModel.from_moments(_compute_moments(labelled), pooling, shrinkage)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is of good quality.

    Null texts are scored as empty strings. The score depends only on `text`, so duplicate rows get the same score.
    """
    return documents.withColumn("score", _score_column(documents, model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least `min_score`, leaving the schema unchanged."""
    return documents.where(_score_column(documents, model) >= min_score)


def _score_column(documents: DataFrame, model: QualityModel) -> Column:
    return make_text_udf(documents.sparkSession, model.scores, "double")(
        documents["text"]
    )


def _compute_moments(labelled: DataFrame) -> np.ndarray:
    terms = ["1D", *(f"statistics[{index}]" for index in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    sums = (
        expr(f"sum({terms[row]} * {terms[column]})")
        for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, *values in labelled.groupBy("label").agg(*sums).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments
