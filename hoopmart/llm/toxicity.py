"""Toxicity scoring based on the maximal-scoring passages of a text.

Each term scores its toxic-versus-clean log-odds minus a small cost, so the cumulative score rises
over abusive text and falls over ordinary text. One linear scan finds every maximal segment,
regardless of the length of the surrounding text. Extreme-value statistics estimate how often such
passages occur in clean text of the same length, and logistic calibration converts their combined
surprisal into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.lexicon import Lexicon, MixturePrior, fit_lexicon
from hoopmart.llm.logistic import fit_logistic_regression, sigmoid
from hoopmart.llm.rows import bounded_sample, get_consistent_labels
from hoopmart.llm.segments import (
    ChanceModel,
    Segment,
    combined_surprisal,
    find_maximal_segments,
)
from hoopmart.llm.tokens import Tokens, term_spans, terms
from hoopmart.llm.workers import map_batches, map_texts
from hoopmart.operators.lineage import Scratch

ASSESSMENT_TYPE = (
    "struct<score: double, passages: array<struct<"
    "start: long, end: long, log_odds: double, e_value: double, text: string>>>"
)
CALIBRATION_L2_PENALTY = 0.1
# Training examples are bucketed by their evidence, rounded to this many decimal places.
EVIDENCE_DECIMALS = 2

# The maximal segments of one text, paired with their log E-values.
Passages = list[tuple[Segment, float]]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null model of clean text, and a logistic calibration from evidence to score."""

    lexicon: Lexicon
    term_cost: float
    chance: ChanceModel
    intercept: float = 0.0
    slope: float = 0.0

    def assess(self, text: Column, max_e_value: float = 1.0) -> Column:
        """Return a text's `score` in [0, 1] and its `passages` with E-value up to `max_e_value`.

        A passage covers whole words. It has `start` and exclusive `end` offsets in code points,
        `log_odds`, `e_value` (the expected number of passages at least as strong in clean text of
        the same length) and `text`. A null or empty text has no passages and gets the minimum
        score, as does any text with no term whose log-odds exceed the cost.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: broadcast_model.value.assess_all(texts, max_e_value),
            ASSESSMENT_TYPE,
        )

    def assess_all(self, texts: pa.Array, max_e_value: float) -> pa.Array:
        tokens = terms(texts)
        log_odds = self.lexicon.log_odds[self.lexicon.kinds_of(tokens.vocabulary)]
        passages_by_text = list(
            self._passages(tokens, (log_odds - self.term_cost)[tokens.ids])
        )
        scores = [
            sigmoid(self.intercept + self.slope * _compute_evidence(passages))
            for passages in passages_by_text
        ]
        significant = [
            [
                (segment, log_e)
                for segment, log_e in passages
                if math.exp(log_e) <= max_e_value
            ]
            for passages in passages_by_text
        ]
        results = zip(scores, _format_passages(texts, significant))
        return pa.array(
            [{"score": score, "passages": passages} for score, passages in results]
        )

    def unseen_evidence(self, examples: pa.RecordBatch) -> pa.RecordBatch:
        """Return the `label` and leave-one-out `evidence` of each training example."""
        tokens = terms(examples["text"])
        kinds = self.lexicon.kinds_of(tokens.vocabulary)[tokens.ids]
        log_odds = self.lexicon.left_out[
            examples["label"].to_numpy()[tokens.owners], kinds
        ]
        evidence = list(
            map(_compute_evidence, self._passages(tokens, log_odds - self.term_cost))
        )
        return pa.record_batch({"label": examples["label"], "evidence": evidence})

    def _passages(self, tokens: Tokens, scores: np.ndarray) -> Iterator[Passages]:
        for start, end in pairwise(tokens.offsets.tolist()):
            term_scores = scores[start:end]
            prefix_sums = np.cumulative_sum(term_scores, include_initial=True)
            positive_segments = (
                Segment(i, i + 1, prefix_sums.item(i), prefix_sums.item(i + 1))
                for i in np.flatnonzero(term_scores > 0).tolist()
            )
            yield [
                (segment, self.chance.log_e_value(segment.score, len(term_scores)))
                for segment in find_maximal_segments(positive_segments)
            ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 10_000_000,
    prior: MixturePrior = MixturePrior(),
    term_cost: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the `text` of up to `max_examples` documents, joined to `labels` on `doc_id`.

    A `label` of 1 means toxic. Null, conflicting and unmatched labels are ignored, and duplicate
    rows together count as one text. Each term is penalized by `term_cost` plus the mean log-odds of
    clean text, if that is positive, so clean text always has a negative expected score. A toxic
    term with log-odds 5 can therefore join a passage across up to 5 / `term_cost` neutral terms.
    The other parameters are passed to `fit_lexicon`. Without toxic examples, no text is classified
    as toxic.
    """
    if term_cost <= 0:
        raise ValueError("The cost of a term must be positive")
    sampled_labels = F.broadcast(
        bounded_sample(get_consistent_labels(labels), max_examples)
    )
    with Scratch(documents.sparkSession) as scratch:
        examples = scratch.write(
            documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        )
        lexicon = fit_lexicon(examples, prior, max_terms)
        cost = term_cost + max(float(lexicon.chances @ lexicon.log_odds), 0)
        null_model = ChanceModel.fit(lexicon.log_odds - cost, lexicon.chances, cost)
        model = ToxicityModel(lexicon, cost, null_model)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
        schema = "label int, evidence double"
        evidence_df = map_batches(
            examples, lambda batch: broadcast_model.value.unseen_evidence(batch), schema
        )
        histogram = (
            evidence_df.groupBy("label", F.round("evidence", EVIDENCE_DECIMALS))
            .count()
            .collect()
        )
        broadcast_model.destroy()

    # Add a clean pseudo-example with zero evidence, so a model fit on no examples flags nothing.
    label, evidence, count = np.array(sorted([(0, 0.0, 1), *histogram])).T
    signed_features = np.column_stack([np.ones_like(evidence), evidence]) * (
        2 * label[:, None] - 1
    )
    intercept, slope = fit_logistic_regression(
        signed_features, CALIBRATION_L2_PENALTY, count
    )
    return replace(model, intercept=intercept, slope=max(slope, 0.0))


def _compute_evidence(passages: Passages) -> float:
    return math.log1p(combined_surprisal([log_e for _, log_e in passages]))


def _format_passages(
    texts: pa.Array, passages_by_text: list[Passages]
) -> list[list[dict]]:
    """Format passages with their offsets and source text, re-reading only texts that have any."""
    formatted = [[] for _ in passages_by_text]
    text_indices = np.flatnonzero([len(passages) for passages in passages_by_text])
    for text_index, spans in zip(text_indices, term_spans(texts.take(text_indices))):
        text = texts[text_index].as_py()
        for segment, log_e in passages_by_text[text_index]:
            start = spans.item(segment.start, 0)
            end = spans.item(segment.end - 1, 1)
            formatted[text_index].append(
                {
                    "start": start,
                    "end": end,
                    "log_odds": segment.score,
                    "e_value": math.exp(log_e),
                    "text": text[start:end],
                }
            )
    return formatted
