"""Tests for the quadratic discriminant classifier: numerical correctness and edge-case rows and labels."""

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm.kernels.text_statistics import compute_text_statistics
from haulbook.llm.quality import Gaussian, fit_quality, filter_by_quality, score_quality
from tests.llm.support import collect_row_counts, create_documents_df, random_text


def random_low_quality_text(seed):
    """Generate synthetic low-quality text by repeating a few uppercase words with exclamation marks."""
    return (random_text(seed, 6).upper().replace(" ", "!! ") + " ") * (5 + seed % 20)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_log_density_with_cached_factor_matches_direct_formula():
    rng = np.random.default_rng(0)
    mean = rng.random(4)
    points = rng.random((5, 4))
    covariance = np.cov(rng.random((4, 30)))
    distances = [
        (point - mean) @ np.linalg.solve(covariance, point - mean) for point in points
    ]
    expected = (
        np.log(0.3) - (np.linalg.slogdet(covariance)[1] + np.array(distances)) / 2
    )
    assert Gaussian.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
        expected
    )


def test_text_statistics_are_independent_of_batching():
    texts = [
        "",
        "one",
        "one one",
        " \n",
        random_text(1, 50),
        random_low_quality_text(2),
        "😀",
    ]
    unbatched_stats = np.vstack(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert np.isfinite(unbatched_stats).all()
    assert compute_text_statistics(pa.array(["before", *texts])[1:]) == pytest.approx(
        unbatched_stats
    )


def test_model_fits_on_valid_labels_and_scores_full_texts(spark):
    rows = [
        (
            doc_id,
            (
                random_text(doc_id, 30 + doc_id)
                if doc_id % 2
                else random_low_quality_text(doc_id)
            ),
        )
        for doc_id in range(80)
    ]
    votes = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (1, 1),
        (1, 0),
        (80, 0),
        (80, 1),
        (81, None),
        (None, 1),
    ]
    model = fit_quality(
        create_documents_df(spark, [*rows, (80, "tied"), (81, None), (None, "x")]),
        create_labels_df(spark, votes),
    )
    assert model.good.mean == pytest.approx(
        compute_text_statistics(pa.array([text for _, text in rows[1::2]])).mean(axis=0)
    )

    good_text = random_text(500, 70)
    degraded_text = random_text(500, 70) + " " + random_low_quality_text(3) * 3000
    holdout_df = create_documents_df(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text),
            (2, random_low_quality_text(501)),
            (3, degraded_text),
            (4, None),
            (5, ""),
        ],
    )
    scores = dict(score_quality(holdout_df, model).select("doc_id", "score").collect())
    assert scores[1] == scores[None] > 0.9
    assert max(scores[2], scores[3]) < 0.1
    assert 0 <= scores[4] == scores[5] <= 1
    filtered_df = filter_by_quality(holdout_df.where("text != ''"), model, 0.7)
    assert collect_row_counts(filtered_df, "doc_id", "score") == {
        (1, "extra"): 2,
        (None, "extra"): 1,
    }


@pytest.mark.parametrize(("votes", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, votes, score):
    documents_df = create_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_quality(documents_df, create_labels_df(spark, votes))
    assert [
        row.score for row in score_quality(documents_df, model).collect()
    ] == pytest.approx([score] * 2)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert score_quality(
        empty_df, fit_quality(empty_df, create_labels_df(spark, [(1, 1)]))
    ).isEmpty()
