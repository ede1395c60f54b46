"""Tests for sequence packing: tokenizer parity, subset-sum search and lossless round trips."""

import json
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopmart.llm import packing, queries
from hoopmart.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import create_df, values

END, PAD = 1, 50256
length_counts_strategy = st.dictionaries(
    st.integers(1, 30), st.integers(1, 4), max_size=5
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(path):
    return load_reference_encoder(path)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_per_word_encoding_matches_full_text_encoding(path, plain_ids):
    rng = random.Random(23)
    alphabet = "    \n\n\n\r\t\x1c\x7f\x85\xa0\u2003\u3000\ufeffabrelv'''s1..,,é東😀"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    assert encode_texts(Encoder(path), texts) == [plain_ids(text) for text in texts]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words(path, tmp_path):
    config = json.loads(path.read_text())
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    (tmp_path / "other.json").write_text(json.dumps(config))
    reference_encode = load_reference_encoder(tmp_path / "other.json")
    texts = EDGE_CASE_TEXTS[1:]
    assert encode_texts(Encoder(tmp_path / "other.json"), texts) == [
        reference_encode(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(length_counts_strategy, st.integers(0, 60))
def test_best_fill_matches_exhaustive_search(length_counts, capacity):
    combinations = product(*(range(count + 1) for count in length_counts.values()))
    sums = {
        sum(length * n for length, n in zip(length_counts, counts))
        for counts in combinations
    }
    best_fill = packing.find_best_fill(length_counts, capacity)
    assert best_fill <= Counter(length_counts)
    assert sum(best_fill.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12)))
def test_packs_every_piece_once_with_bounded_pattern_count(histogram):
    packed_counts = Counter()
    patterns = list(packing.plan_packing_patterns(histogram, 30))
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 30
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 4 * 30


def test_minimum_slack_finds_packing_missed_by_first_fit_decreasing():
    assert list(packing.plan_packing_patterns({4: 2, 3: 4}, 10)) == [
        (Counter({4: 1, 3: 2}), 2)
    ]


def test_packed_sequences_round_trip_every_document(spark, path, plain_ids):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        *(generate_text(rng, n) for n in range(60)),
    ]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, list(enumerate(texts))), path, END, capacity=48
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=48)
    restored = {}
    for sequence in packing.assemble_sequences(packed_df, PAD, capacity=48).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 48
        )
        assert set(ids[sequence.n_tokens :]) <= {PAD}
        for offset, length, doc_id, start in sequence.pieces:
            restored[doc_id, start] = ids[offset : offset + length]
    actual = [(doc_id, i) for (doc_id, _), ids in sorted(restored.items()) for i in ids]
    assert actual == [
        (n, i) for n, text in enumerate(texts) for i in [*plain_ids(text), END]
    ]


def test_duplicate_pieces_and_null_ids_get_distinct_slots(spark):
    rows = [(1, 0, 3)] * 300 + [(None, 0, 4)] * 150
    pieces_df = with_colliding_columns(
        create_df(spark, "doc_id bigint, start bigint, length bigint", rows)
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=10)
    slots = values(packed_df, "sequence_id", "offset", "length")
    assert slots == [
        (n, *slot) for n in range(150) for slot in [(0, 4), (4, 3), (7, 3)]
    ]
    assert_colliding_columns_unchanged(packed_df)
    with pytest.raises(ValueError, match="150 pieces have no length from 1 to 3"):
        packing.pack_pieces(pieces_df, capacity=3)


def test_empty_table_returns_no_pieces(spark, path):
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, []), path, END)
    ).isEmpty()


def test_sample_corpus_is_fully_packed_with_little_padding(spark, samples, plain_ids):
    corpus = read_sample_table(samples, "sf0.001", "documents")
    ids_by_doc = {
        doc_id: [*plain_ids(text), END]
        for doc_id, text in zip(corpus.doc_id, corpus.text)
    }
    pieces = (
        queries.packed_pieces(spark, samples / "sf0.001")
        .toPandas()
        .sort_values("offset")
    )
    for piece in pieces.itertuples():
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], TOKEN_ID_DTYPE
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() == 2048
    assert pieces.length.sum() == sum(map(len, ids_by_doc.values()))
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()
