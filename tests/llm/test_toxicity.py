"""Test the maximal segment search against brute force, its statistics, and held-out accuracy."""

import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmart.llm import queries
from hoopmart.llm.lexicon import MixturePrior
from hoopmart.llm.segments import (
    ChanceModel,
    Segment,
    combined_surprisal,
    find_maximal_segments,
)
from hoopmart.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    documents,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import create_df

# Placeholder words used in place of real abusive terms.
INSULTS = ["grub", "snark", "blatt"]
LABELS_SCHEMA = "doc_id bigint, label int"


def find_segments(scores) -> list[Segment]:
    prefix_sums = [0, *accumulate(scores)]
    positive_segments = (
        Segment(i, i + 1, prefix_sums[i], prefix_sums[i + 1])
        for i, s in enumerate(scores)
        if s > 0
    )
    return find_maximal_segments(positive_segments)


def reference_maximal_segments(scores, low: int, high: int) -> list[tuple[int, int]]:
    spans = [(i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    before, after = (
        reference_maximal_segments(scores, *bounds)
        for bounds in ((low, start), (end, high))
    )
    return [*before, (start, end), *after]


def get_log_odds(model, terms: list[str]) -> np.ndarray:
    return model.lexicon.log_odds[model.lexicon.kinds_of(pa.array(terms))]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    examples = [(generate_text(rng, 80), 0) for _ in range(400)]
    examples += [
        (f"{generate_text(rng, 40)} {word} {generate_text(rng, 40)}", 1)
        for word in INSULTS * 25
    ]
    # Add many near-duplicates of a toxic text with a rare benign word, and one toxic text that repeats another.
    duplicated_text = f"{generate_text(rng, 200)} daffodil grub"
    examples += [(f"{generate_text(rng, 2)} {duplicated_text}", 1) for _ in range(60)]
    examples += [("snark " + "tulip " * 500, 1), (None, 1), ("", 0)]
    corpus_df = with_colliding_columns(
        documents(spark, [(n, e[0]) for n, e in enumerate(examples)])
    )
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    return fit_toxicity(
        corpus_df,
        create_df(spark, LABELS_SCHEMA, [*labels, (None, 1), (-5, 1), (0, None)]),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=18))
def test_linear_scan_finds_maximal_segments(scores):
    actual = [(segment.start, segment.end) for segment in find_segments(scores)]
    assert actual == reference_maximal_segments(scores, 0, len(scores))


def test_segment_search_is_linear_for_declining_prefix_sums():
    assert len(find_segments([1, -2] * 200_000)) == 200_000


def test_e_values_closely_bound_segment_counts_for_random_scores():
    gains = np.array([2.0, 4.0])
    probabilities = np.array([0.002, 0.0005])
    null_model = ChanceModel.fit(gains, probabilities, cost=0.05)
    scores = np.random.default_rng(7).choice(
        [*gains, -0.05], 400_000, p=[*probabilities, 0.9975]
    )
    segment_scores = [segment.score for segment in find_segments(scores.tolist())]
    for threshold in (3.9, 5.0):
        expected = math.exp(null_model.log_e_value(threshold, len(scores)))
        assert (
            expected / 10
            < sum(score >= threshold for score in segment_scores)
            < expected
        )


def test_surprisal_increases_with_passage_count_and_significance():
    ordered_cases = [
        [],
        [3.0],
        [0.0],
        [-2.0],
        [-2.0, -2.0],
        [-2.0, -2.0, -2.0],
        [-5000.0],
    ]
    surprisals = [combined_surprisal(log_e_values) for log_e_values in ordered_cases]
    assert surprisals[0] == 0 and (np.diff(surprisals) > 0).all()


def test_near_duplicates_and_repeated_words_do_not_inflate_log_odds(model):
    assert min(get_log_odds(model, INSULTS)) > 5
    assert 0 < max(get_log_odds(model, ["daffodil", "tulip"])) < model.term_cost


def test_seen_terms_have_signed_log_odds_and_clean_text_has_negative_drift(model):
    clean_log_odds = get_log_odds(model, generate_text(random.Random(33), 2000).split())
    assert clean_log_odds.min() < 0 < clean_log_odds.max() and clean_log_odds.all()
    assert (
        clean_log_odds.mean() < model.term_cost and get_log_odds(model, ["unseen"]) == 0
    )
    doc_counts = [(0, 90), (0, 1), (1, 0), (3, 0), (9, 0)]
    log_odds = [
        MixturePrior().log_odds(n_toxic, n_clean, share=0.1)
        for n_toxic, n_clean in doc_counts
    ]
    assert log_odds == sorted(log_odds) and log_odds[1] < 0 < log_odds[2] < 0.05


def test_exceeding_max_terms_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 1 terms"):
        fit_toxicity(
            documents(spark, [(0, "a b")]),
            create_df(spark, LABELS_SCHEMA, [(0, 1)]),
            max_terms=1,
        )


def test_scores_match_brute_force_including_duplicate_rows_and_empty_input(
    spark, model
):
    rng = random.Random(34)
    words = [*INSULTS, *generate_text(rng, 60).split()]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(15)] * 2
    for text, result in zip(
        texts, apply_to_texts(spark, model.assess, texts), strict=True
    ):
        scores = (get_log_odds(model, text.split()) - model.term_cost).tolist()
        passage_scores = [
            sum(scores[i:j])
            for i, j in reference_maximal_segments(scores, 0, len(scores))
        ]
        surprisal = combined_surprisal(
            [model.chance.log_e_value(s, len(scores)) for s in passage_scores]
        )
        logit = model.intercept + model.slope * math.log1p(surprisal)
        assert result.score == pytest.approx(1 / (1 + math.exp(-logit)))
    empty_df = documents(spark, [])
    assert not empty_df.select(model.assess(empty_df.text)).collect()


def test_finds_all_passages_in_long_text(spark, model):
    filler = generate_text(random.Random(8), 100_000)
    texts = [f"GRUB, ko snark blatt! {filler} blatt snark grub", filler]
    toxic, clean = apply_to_texts(spark, model.assess, texts)
    passages = [
        (passage.start, passage.end, passage.text) for passage in toxic.passages
    ]
    end = len(texts[0])
    assert passages == [
        (0, 21, "GRUB, ko snark blatt!"),
        (end - 16, end, "blatt snark grub"),
    ]
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.passages


def test_passage_offsets_are_in_code_points_for_any_prefix(spark, model):
    toxic_text = "«Grub»\t12 snark-blatt"
    prefixes = [f"{text}\n" for text in [*EDGE_CASE_TEXTS[1:], "x" * 200]]
    results = apply_to_texts(
        spark, model.assess, [f"{prefix}{toxic_text} ba" for prefix in prefixes]
    )
    for prefix, (_, [passage]) in zip(prefixes, results, strict=True):
        assert (passage.start, passage.end) == (len(prefix), len(prefix + toxic_text))
        assert passage.text == toxic_text


def test_edge_case_texts_score_as_clean(spark, model):
    results = apply_to_texts(spark, model.assess, EDGE_CASE_TEXTS)
    assert len({row.score for row in results}) == 1 and 0 < results[0].score < 0.1


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_model_without_toxic_examples_predicts_clean(spark, labels):
    corpus_df = documents(spark, [(0, "grub")][: len(labels)])
    [result] = apply_to_texts(
        spark,
        fit_toxicity(corpus_df, create_df(spark, LABELS_SCHEMA, labels)).assess,
        ["grub"],
    )
    assert result.score < 0.5


def test_held_out_accuracy_on_sample_corpus(spark, samples):
    scores_pdf = (
        queries.toxicity_scores(spark, samples / "sf0.1").drop("passages").toPandas()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores_pdf.doc_id
    ]
    assert (
        len(scores_pdf) == 10_000
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_sample_table(samples, "sf0.1", "labels")
    )
    flag_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_model_separates_classes_with_few_toxic_examples(spark, samples, scale):
    scores_pdf = (
        queries.toxicity_scores(spark, samples / scale).drop("passages").toPandas()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_sample_table(samples, scale, "labels")
    )
    flag_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert (
        scores_pdf.score.nunique() > 10 and flag_rates[1] > 0.66 and flag_rates[0] == 0
    )
