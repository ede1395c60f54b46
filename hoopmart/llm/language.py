"""Language identification using unigram models that marginalize over all segmentations of a text.

Each language has its own probabilities over a fixed subword vocabulary, fitted by
expectation-maximisation. A text is modelled as a sequence of terms, each prefixed with a space.
Pieces never cross term boundaries, so the forward algorithm runs once per distinct term and the
term likelihoods are multiplied.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.lattice import Lattice, Vocabulary
from hoopmart.llm.memo import WordCache
from hoopmart.llm.tokens import terms
from hoopmart.llm.workers import map_batches, map_texts
from hoopmart.operators.lineage import Scratch

UNDETERMINED = "und"
RESULT_TYPE = "struct<lang: string, score: double>"
# Each term is looked up or scored once per slice of texts, so larger slices amortize that cost.
MAX_SLICE_BYTES = 4 * 2**20
# Number of (term, language) scores computed per batch, which bounds the lattice size.
SCORES_PER_BATCH = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log priors, and one column of piece log probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return the most likely `lang` of the full text and its posterior probability as `score`.

        Ties are broken alphabetically. Returns `und` with score 0 if the text is null or contains
        no letters, or if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            partial(_predict_languages, broadcast_model),
            RESULT_TYPE,
            MAX_SLICE_BYTES,
        )

    def log_likelihoods(self, distinct_terms: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per term and one column per language."""
        return (
            self._memo(distinct_terms)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )

    def lattice(self, distinct_terms: pa.Array) -> Lattice:
        return Lattice(
            self.vocabulary, pc.utf8_replace_slice(distinct_terms, 0, 0, " ")
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._forward_scores)

    def _forward_scores(self, distinct_terms: pa.Array) -> pa.Array:
        scores = np.zeros((len(distinct_terms), len(self.languages)))
        batch_size = max(1, SCORES_PER_BATCH // len(self.languages))
        for start in range(0, len(scores), batch_size):
            lattice = self.lattice(distinct_terms[start : start + batch_size])
            scores[start : start + batch_size] = lattice.log_likelihoods(self.log_probs)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def fit_language_model(
    examples: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on all rows of `text` and `lang`, ignoring those with a null `lang`.

    The texts are read once into a table of term counts, which each iteration scans. Only the
    expected piece counts are collected to the driver, and `smoothing` is added to each. Raises
    `ValueError` if there are more than `max_languages` languages, to bound the broadcast model size.
    """
    spark = examples.sparkSession
    examples = examples.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"The examples are in more than {max_languages} languages")
    log_priors = _to_log_probabilities(
        np.array([row["count"] for row in lang_counts], float)
    )
    uniform_log_probs = _to_log_probabilities(
        np.ones((len(vocabulary), len(lang_counts)))
    )
    model = LanguageModel(
        vocabulary, [row["lang"] for row in lang_counts], log_priors, uniform_log_probs
    )

    with Scratch(spark) as scratch:
        count_terms = partial(_count_terms, model.languages)
        batch_counts = map_batches(
            examples, count_terms, "language long, term string, n long"
        )
        term_counts = scratch.write(
            batch_counts.groupBy("language", "term").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            broadcast_model = spark.sparkContext.broadcast(model)
            expected_counts = map_batches(
                term_counts,
                partial(_compute_expected_counts, broadcast_model),
                "cell long, uses double",
            )
            flat_indices, totals = (
                expected_counts.groupBy("cell").sum("uses").toArrow().columns
            )
            broadcast_model.destroy()
            counts = np.full(uniform_log_probs.shape, smoothing)
            counts.flat[flat_indices.to_numpy()] += totals.to_numpy()
            model = replace(model, log_probs=_to_log_probabilities(counts))
    return model


def _count_terms(languages: list[str], examples: pa.RecordBatch) -> pa.RecordBatch:
    tokens = terms(examples["text"])
    example_lang_ids = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
    lang_ids, term_ids, counts = tokens.counted_by(example_lang_ids)
    term_strings = tokens.vocabulary.take(term_ids).cast(pa.string())
    return pa.record_batch({"language": lang_ids, "term": term_strings, "n": counts})


def _compute_expected_counts(
    shared: Broadcast, term_counts: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the expected count (`uses`) per flat index (`cell`) of the piece-by-language matrix."""
    model: LanguageModel = shared.value
    flat_indices, expected_counts = [], []
    for lang_id in pc.unique(term_counts["language"]).to_pylist():
        lang_terms = term_counts.filter(pc.equal(term_counts["language"], lang_id))
        lattice = model.lattice(lang_terms["term"])
        counts = lattice.expected_counts(
            model.log_probs[:, lang_id], lang_terms["n"].to_numpy()
        )
        flat_indices.append(np.flatnonzero(counts) * len(model.languages) + lang_id)
        expected_counts.append(counts[counts > 0])
    return pa.record_batch(
        {"cell": np.concatenate(flat_indices), "uses": np.concatenate(expected_counts)}
    )


def _predict_languages(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model: LanguageModel = shared.value
    if not model.languages:
        return pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(texts))
    tokens = terms(texts)
    term_scores = model.log_likelihoods(tokens.vocabulary)
    log_joint = model.log_priors + np.column_stack(
        [tokens.total(scores[tokens.ids]) for scores in term_scores.T]
    )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    best_lang_ids = np.where(has_letter, log_joint.argmax(axis=1), len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_lang_ids)
    return pc.make_struct(labels, posterior * has_letter, field_names=["lang", "score"])


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))
