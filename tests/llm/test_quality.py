"""Test the pairwise quality ranker, its quantile threshold, and held-out accuracy."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hoopmart.llm import queries
from hoopmart.llm.logistic import fit_logistic_regression, sigmoid
from hoopmart.llm.quality import (
    PASS_THRESHOLD,
    calibrate,
    drop_weakest,
    fit_ranker,
    preferences_from_labels,
    score_documents,
)
from hoopmart.llm.quality_features import extract_quality_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    assert_runs_in_the_jvm,
    documents,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import create_df, values

PAIRS_SCHEMA = "winner_id bigint, loser_id bigint"


@pytest.fixture(scope="module")
def graded(spark):
    """Return 40 documents whose fraction of junk tokens increases with doc_id."""
    rng = random.Random(11)
    return documents(
        spark,
        [(n, generate_text(rng, 400 - 8 * n) + " $$$" * 8 * n) for n in range(40)],
    )


@pytest.fixture(scope="module")
def ranker(spark, graded):
    pairs = [(n, n + gap) for gap in (3, 7) for n in range(40 - gap)]
    return fit_ranker(
        graded, create_df(spark, PAIRS_SCHEMA, [*pairs, (None, 1), (1, 999), (2, 2)])
    )


def scores(classifier, df) -> list[float]:
    return [
        score for _, score in values(df.select("doc_id", classifier.score(df.text)))
    ]


def test_pairwise_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(12)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < sigmoid(differences @ true_weights)
    fitted_weights = fit_logistic_regression(
        np.where(first_wins[:, None], differences, -differences), ridge=0.01
    )
    assert np.allclose(fitted_weights, true_weights, atol=0.1)


def test_labels_produce_one_pair_per_majority_class_document(spark):
    labels_df = create_df(
        spark, "doc_id bigint, label int", [(n, int(n >= 3)) for n in range(15)]
    )
    pairs = values(preferences_from_labels(labels_df))
    assert [winner for winner, _ in pairs] == list(range(3, 15))
    assert Counter(loser for _, loser in pairs) == {0: 4, 1: 4, 2: 4}
    assert preferences_from_labels(labels_df, max_per_label=2).count() == 2
    assert preferences_from_labels(labels_df.where("label = 1")).isEmpty()


def test_scores_follow_preferences_and_threshold_rejects_requested_fraction(
    graded, ranker
):
    classifier = calibrate(ranker, graded, reject_share=0.25)
    doc_scores = scores(classifier, graded)
    assert np.corrcoef(np.argsort(np.argsort(doc_scores)), np.arange(40))[0, 1] < -0.99
    assert (
        sum(score < PASS_THRESHOLD for score in doc_scores) == 10
        and max(doc_scores) == 1
    )

    filtered_df = classifier.keep(with_colliding_columns(graded))
    assert values(filtered_df, "doc_id") == [
        n for n, score in enumerate(doc_scores) if score >= PASS_THRESHOLD
    ]
    assert_colliding_columns_unchanged(filtered_df)


def test_ranker_minimizes_regularized_pairwise_loss(graded, ranker):
    features = extract_quality_features(pa.array([text for _, text in values(graded)]))
    differences = [
        features[n] - features[n + gap] for gap in (3, 7) for n in range(40 - gap)
    ]
    log_likelihood_gradient = sum(
        diff / (1 + math.exp(diff @ ranker.weights)) for diff in differences
    )
    assert np.allclose(log_likelihood_gradient, 0.01 * ranker.weights, atol=1e-4)


def test_scores_match_full_ranking_and_compute_features_once(spark, graded, ranker):
    rows = [*values(graded), *values(graded)[:4], *enumerate(EDGE_CASE_TEXTS, 100)]
    raw_scores = (
        extract_quality_features(pa.array([text or "" for _, text in rows]))
        @ ranker.weights
    )
    buckets = [math.floor(1000 * math.asinh(raw_score)) for raw_score in raw_scores]
    quantiles = [
        sum(other <= bucket for other in buckets) / len(buckets) for bucket in buckets
    ]
    rescaled = [
        0.7 * q / 0.4 if q <= 0.4 else 0.7 + 0.3 * (q - 0.4) / 0.6 for q in quantiles
    ]
    expected = sorted((doc_id, score) for (doc_id, _), score in zip(rows, rescaled))

    corpus_df = with_colliding_columns(documents(spark, rows))
    scored_df, filtered_df = (
        transform(ranker, corpus_df, 0.4)
        for transform in (score_documents, drop_weakest)
    )
    assert np.allclose(values(scored_df), expected, atol=1e-5)
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, score in expected if score >= 0.7
    ]
    assert_colliding_columns_unchanged(filtered_df)
    assert_runs_in_the_jvm(scored_df.join(filtered_df, "doc_id"))


def test_default_calibration_keeps_all_documents_in_clean_corpus(graded, ranker):
    clean_df = graded.where("doc_id < 3")
    assert calibrate(ranker, clean_df).keep(clean_df).count() == 3


def test_tied_documents_all_pass_and_edge_case_texts_are_scored(spark, graded, ranker):
    duplicates_df = documents(spark, [(None, "the same text")] * 4)
    assert (
        calibrate(ranker, duplicates_df, reject_share=0.5).keep(duplicates_df).count()
        == 4
    )

    junk_suffixed_text = generate_text(random.Random(13), 3000) + " $$$" * 100_000
    edge_cases_df = documents(
        spark, list(enumerate([*EDGE_CASE_TEXTS, junk_suffixed_text]))
    )
    actual = scores(calibrate(ranker, graded, reject_share=0.25), edge_cases_df)
    assert (
        actual[0] == actual[1]
        and actual[-1] < PASS_THRESHOLD
        and all(0 <= s <= 1 for s in actual)
    )


def test_ranker_without_training_data_keeps_all_documents(spark, graded):
    empty_df = documents(spark, [])
    untrained_ranker = fit_ranker(empty_df, create_df(spark, PAIRS_SCHEMA, []))
    for corpus_df in (graded, empty_df):
        assert calibrate(untrained_ranker, corpus_df).keep(graded).count() == 40


def test_held_out_accuracy_on_sample_corpus(spark, samples):
    scores_pdf = queries.quality_scores(spark, samples / "sf0.1").toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores_pdf.doc_id
    ]
    assert (
        len(scores_pdf) == 10_000
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_sample_table(samples, "sf0.1", "labels")
    )
    pass_rates = held_out_pdf.groupby("quality").predicted.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
