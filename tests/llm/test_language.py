"""Tests for language identification: forward algorithm vs. brute force, and held-out accuracy."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmart.llm import lattice as lattices
from hoopmart.llm import queries
from hoopmart.llm.language import fit_language_model
from hoopmart.llm.lattice import Lattice, Vocabulary
from tests.llm.corpus import (
    apply_to_texts,
    documents,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"bbab", b" a", "é".encode(), b"\xa9a"])
LOG_PROBS = np.log(np.random.default_rng(9).dirichlet(np.ones(len(VOCABULARY)), 2).T)
# Syllables for two synthetic languages.
SYLLABLES = {"ab": "ab ba aba", "xy": "xy zé yx"}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (i, len(piece))
        for i, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return [
        [i, *rest]
        for i, length in prefixes
        for rest in enumerate_segmentations(word[length:])
    ]


def reference_forward(word: bytes, log_probs: np.ndarray) -> np.ndarray:
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}
    states = [np.zeros(log_probs.shape[1])]
    for end in range(1, len(word) + 1):
        starts = [start for start in range(end) if word[start:end] in piece_ids]
        path_log_probs = [
            states[start] + log_probs[piece_ids[word[start:end]]] for start in starts
        ]
        states.append(np.logaddexp.reduce(path_log_probs))
    return states[-1]


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.text("abé ", max_size=7), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(VOCABULARY, pa.array(words))
    weights = np.arange(1, len(words) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY))
    for word, weight in zip(words, weights):
        segmentations = enumerate_segmentations(word.encode())
        probs = np.array(
            [
                np.exp(LOG_PROBS[segmentation].sum(axis=0))
                for segmentation in segmentations
            ]
        )
        likelihoods.append(probs.sum(axis=0))
        for segmentation, prob in zip(segmentations, probs[:, 0]):
            np.add.at(expected_counts, segmentation, weight * prob / likelihoods[-1][0])
    assert np.allclose(lattice.log_likelihoods(LOG_PROBS), np.log(likelihoods))
    assert np.allclose(
        lattice.expected_counts(LOG_PROBS[:, 0], weights), expected_counts
    )


def test_chunked_lattice_matches_unchunked_on_long_words(monkeypatch):
    rng = random.Random(29)
    words = ["".join(rng.choices("abé", k=length)) for length in (200, 3, 81)]
    weights = np.arange(1, 4)
    unchunked_counts = Lattice(VOCABULARY, pa.array(words)).expected_counts(
        LOG_PROBS[:, 0], weights
    )
    monkeypatch.setattr(lattices, "STRETCH_BYTES", 7)
    lattice = Lattice(VOCABULARY, pa.array(words))
    expected = [reference_forward(word.encode(), LOG_PROBS) for word in words]
    assert np.allclose(lattice.log_likelihoods(LOG_PROBS), expected, rtol=1e-12)
    assert np.allclose(
        lattice.expected_counts(LOG_PROBS[:, 0], weights), unchunked_counts
    )


def test_predictions_match_reference_forward_pass_over_full_text(spark):
    rng = random.Random(30)
    rows = [
        (n, generate_text(rng, 300, "a b ab é"), lang)
        for n, lang in enumerate(["p", "q", "r"])
    ]
    model = fit_language_model(
        documents(spark, rows, "lang string"), VOCABULARY, iterations=1
    )
    texts = [
        "a" + "".join(rng.choices(alphabet, k=200))
        for alphabet in ("abé", "aBé 1,") * 10
    ]
    for text, (lang, score) in zip(
        texts, apply_to_texts(spark, model.identify, texts), strict=True
    ):
        normalized = "".join(f" {term}" for term in re.findall("[abé]+", text.lower()))
        log_joint = model.log_priors + reference_forward(
            normalized.encode(), model.log_probs
        )
        assert lang == model.languages[log_joint.argmax()]
        assert math.isclose(
            score, math.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )
    empty_df = documents(spark, [])
    assert not empty_df.select(model.identify(empty_df.text)).collect()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    rng = random.Random(10)
    rows = [
        (0, generate_text(rng, 50, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ] * 2
    rows += [(None, None, "ab"), (1, "", "xy"), (2, "qq qq qq", None)]
    model = fit_language_model(
        with_colliding_columns(documents(spark, rows, "lang string")), VOCABULARY
    )
    assert np.allclose(np.exp(model.log_probs).sum(axis=0), 1)

    mixed_text = f"{generate_text(rng, 2000, SYLLABLES['ab'])} {generate_text(rng, 50_000, SYLLABLES['xy'])}"
    texts = ["ABBA!", mixed_text, "ba" * 100_000, None, "", "12 + \u0301?"]
    predictions = apply_to_texts(spark, model.identify, texts)
    assert [lang for lang, _ in predictions] == ["ab", "xy", "ab", "und", "und", "und"]
    assert [round(score, 2) for _, score in predictions] == [1, 1, 1, 0, 0, 0]


def test_ties_resolve_to_first_language(spark):
    tied_df = documents(spark, [(1, "ab", "b"), (2, "ab", "a")], "lang string")
    model = fit_language_model(tied_df, VOCABULARY, iterations=1)
    [(lang, score)] = apply_to_texts(spark, model.identify, ["ba"])
    assert lang == "a" and math.isclose(score, 0.5)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(tied_df, VOCABULARY, max_languages=1)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(
        documents(spark, [], "lang string"), VOCABULARY, iterations=1
    )
    assert apply_to_texts(spark, model.identify, ["ab"]) == [("und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, samples):
    predictions = queries.language_predictions(spark, samples / "sf0.01").toPandas()
    held_out = predictions[predictions.held_out].merge(
        read_sample_table(samples, "sf0.01", "documents")
    )
    assert (
        len(predictions) == 1000 and (held_out.lang_pred == held_out.lang).mean() > 0.99
    )
