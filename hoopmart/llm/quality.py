"""Document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's raw score is linear in its features, and the probability that it is preferred to
another is the logistic function of their score difference. Raw scores are only defined up to a
constant, so they are calibrated to corpus quantiles and the lowest-scoring fraction is rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm.logistic import fit_logistic_regression
from hoopmart.llm.quality_features import NUM_FEATURES, extract_quality_features
from hoopmart.llm.rows import bounded_sample, unique_column_name, get_consistent_labels
from hoopmart.llm.workers import map_texts
from hoopmart.operators.lineage import Scratch, materialize

PASS_THRESHOLD = 0.7
# The corpus histogram bins asinh(raw score). Raw scores within +/-1e6 need about 30,000 bins.
BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the raw score that best separates the training winners from the losers."""

    weights: np.ndarray
    boundary: float

    def band(self, text: Column) -> Column:
        """Return the histogram bin of the full text's raw score."""
        return map_texts(text, lambda texts: pa.array(self.bands(texts)), "long")

    def bands(self, texts: pa.Array) -> np.ndarray:
        return _bin_scores(extract_quality_features(texts) @ self.weights)


@dataclass(frozen=True)
class QualityClassifier:
    """A calibrated ranker and cutoff. `at_most[i]` is the corpus fraction in bins below `bands[i]`."""

    ranker: Ranker
    bands: np.ndarray
    at_most: np.ndarray
    reject_share: float

    def score(self, text: Column) -> Column:
        """Return the text's corpus quantile in [0, 1], rescaled so the cutoff is `PASS_THRESHOLD`.

        Texts in the same bin get the same score, and all pass if any of them would. Null text is
        scored as an empty string.
        """
        return map_texts(text, self._scores, "double")

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to rows whose `text` scores at least `PASS_THRESHOLD`, preserving all columns."""
        return documents.where(self.score(F.col("text")) >= PASS_THRESHOLD)

    def scores_of(self, bins: np.ndarray) -> np.ndarray:
        quantiles = self.at_most[np.searchsorted(self.bands, bins, "right")]
        cutoff = self.reject_share
        failing_scores = np.interp(quantiles, [0, cutoff], [0, PASS_THRESHOLD - 1e-6])
        passing_scores = np.interp(quantiles, [cutoff, 1], [PASS_THRESHOLD, 1])
        return np.where(
            (quantiles <= cutoff) & (cutoff > 0), failing_scores, passing_scores
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.scores_of(self.ranker.bands(texts)))


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = 20_000
) -> DataFrame:
    """Build (`winner_id`, `loser_id`) pairs from (`doc_id`, `label`) rows, preferring label 1 to 0.

    Samples up to `max_per_label` documents per label and pairs the larger class round-robin with
    the smaller one. Null and conflicting labels are ignored. Returns no pairs if only one class is
    present.
    """
    valid_labels = get_consistent_labels(labels)
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.hash("doc_id"), "doc_id")
    )
    samples = [
        bounded_sample(valid_labels.where(valid_labels.label == label), max_per_label)
        for label in (1, 0)
    ]
    counts = dict(valid_labels.groupBy("label").count().collect())
    num_buckets = max(1, min(counts.get(1, 0), counts.get(0, 0), max_per_label))
    winners, losers = (
        sample.select(
            F.col("doc_id").alias(id_col), (row_number % num_buckets).alias("seat")
        )
        for sample, id_col in zip(samples, ("winner_id", "loser_id"))
    )
    return winners.join(F.broadcast(losers), "seat").drop("seat")


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    ridge: float = 0.01,
) -> Ranker:
    """Fit a ranker on up to `max_pairs` (`winner_id`, `loser_id`) pairs that reference `doc_id`.

    Pairs with a null or unknown ID are skipped, and features are averaged for IDs with multiple
    texts. With no pairs, all texts get the same score.
    """
    with Scratch(documents.sparkSession) as scratch:
        non_null_pairs = preferences.select("winner_id", "loser_id").dropna()
        pairs = scratch.write(bounded_sample(non_null_pairs, max_pairs))
        ids = pairs.select(F.explode(F.array("winner_id", "loser_id")).alias("doc_id"))
        texts = documents.select("doc_id", "text").join(
            F.broadcast(ids), "doc_id", "left_semi"
        )
        features_df = texts.select(
            "doc_id",
            map_texts(texts.text, _extract_features, "array<double>").alias("x"),
        )
        mean_features = features_df.groupBy("doc_id").agg(
            *(F.avg(features_df.x[i]) for i in range(NUM_FEATURES))
        )
        features_pdf = mean_features.toArrow().to_pandas().set_index("doc_id")
        pairs_pdf = pairs.toArrow().to_pandas().sort_values(pairs.columns)
    valid_pairs = pairs_pdf[pairs_pdf.isin(features_pdf.index).all(axis=1)]
    winners, losers = (
        features_pdf.loc[valid_pairs[id_col]].to_numpy(float)
        for id_col in valid_pairs.columns
    )
    weights = fit_logistic_regression(winners - losers, ridge)
    return Ranker(weights, _find_decision_boundary(winners @ weights, losers @ weights))


def calibrate(
    ranker: Ranker, documents: DataFrame, reject_share: float | None = None
) -> QualityClassifier:
    """Calibrate a classifier on the `text` column to reject the lowest-scoring `reject_share`.

    `reject_share` defaults to the fraction of the corpus below the ranker's decision boundary, so
    a clean corpus loses no rows. An empty corpus yields a classifier that keeps everything.
    """
    return _build_calibrated_classifier(
        ranker, documents.select(ranker.band(documents["text"])), reject_share
    )


def score_documents(
    ranker: Ranker, documents: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Calibrate the ranker on `documents` and return each row's `doc_id` and `score`.

    Features are computed once per text, and only the resulting bin is materialized.
    """
    binned_df = materialize(
        documents.select("doc_id", ranker.band(documents["text"]).alias("band"))
    )
    classifier = _build_calibrated_classifier(
        ranker, binned_df.select("band"), reject_share
    )
    scores = pa.table(
        {"band": classifier.bands, "score": classifier.scores_of(classifier.bands)}
    )
    # Safe to broadcast: there is one row per bin, and `BINS_PER_UNIT` bounds the number of bins.
    score_lookup = F.broadcast(documents.sparkSession.createDataFrame(scores))
    return binned_df.join(score_lookup, "band").select("doc_id", "score")


def drop_weakest(
    ranker: Ranker, documents: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Filter to rows that reach `PASS_THRESHOLD` in `score_documents`, preserving all columns.

    Rows are materialized with their bins, which is much cheaper than extracting features twice.
    """
    bin_col = unique_column_name(documents, "band")
    binned_df = materialize(
        documents.withColumn(bin_col, ranker.band(documents["text"]))
    )
    classifier = _build_calibrated_classifier(
        ranker, binned_df.select(bin_col), reject_share
    )
    passing_bins = classifier.bands[
        classifier.scores_of(classifier.bands) >= PASS_THRESHOLD
    ]
    return binned_df.where(
        binned_df[bin_col] >= min(passing_bins.tolist(), default=None)
    ).drop(bin_col)


def _build_calibrated_classifier(
    ranker: Ranker, bins_df: DataFrame, reject_share: float | None
) -> QualityClassifier:
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must lie between 0 and 1")
    histogram = bins_df.toDF("band").groupBy("band").count().toArrow()
    bins, counts = (column.to_numpy() for column in histogram.sort_by("band"))
    if not len(bins):
        return QualityClassifier(ranker, bins, np.zeros(1), 0.0)
    cdf = np.cumulative_sum(counts, include_initial=True) / counts.sum()
    if reject_share is None:
        reject_share = cdf[np.searchsorted(bins, _bin_scores(ranker.boundary))]
    return QualityClassifier(ranker, bins, cdf, float(reject_share))


def _extract_features(texts: pa.Array) -> pa.Array:
    return pa.array(list(extract_quality_features(texts)), pa.list_(pa.float64()))


def _bin_scores(raw_scores: np.ndarray | float) -> np.ndarray:
    return np.floor(np.arcsinh(raw_scores) * BINS_PER_UNIT).astype(np.int64)


def _find_decision_boundary(
    winner_scores: np.ndarray, loser_scores: np.ndarray
) -> float:
    """Return the score midpoint that minimizes misclassifications, breaking ties by widest margin."""
    scores = np.unique(np.concatenate([winner_scores, loser_scores]))
    if len(scores) < 2:
        return float(scores.min(initial=0))
    midpoints = (scores[:-1] + scores[1:]) / 2
    errors = np.searchsorted(np.sort(winner_scores), midpoints) - np.searchsorted(
        np.sort(loser_scores), midpoints
    )
    return float(midpoints[np.lexsort((-np.diff(scores), errors))[0]])
