"""Test batch tokenization and slicing, array expressions, sampling and label filtering."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from hoopmart.llm import workers
from hoopmart.llm.arrays import prefix_scan, cumulative_sum
from hoopmart.llm.rows import bounded_sample, get_consistent_labels
from hoopmart.llm.tokens import Tokens, get_bytes_and_offsets, terms, words
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support.league import create_df, values


def to_token_lists(tokens: Tokens) -> list[list[str]]:
    flat_tokens = tokens.vocabulary.take(tokens.ids).to_pylist()
    return [
        flat_tokens[start:end] for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ]


def test_words_split_on_ascii_whitespace_in_sliced_array():
    texts = pa.array(EDGE_CASE_TEXTS)[1:]
    expected = [
        [word.decode() for word in text.encode().split()]
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert to_token_lists(words(texts)) == expected
    assert get_bytes_and_offsets(texts[2:4])[0].tobytes() == b"oneTwo  WORDS"


def test_terms_are_lowercase_letter_runs_and_long_runs_are_not_split():
    texts = pa.array(["Don't STOP, 4éver!", "", "12 ?", "x" * 200])
    assert to_token_lists(terms(texts)) == [
        ["don", "t", "stop", "éver"],
        [],
        [],
        ["x" * 200],
    ]
    assert to_token_lists(terms(pa.array([""]))) == [[]]


def test_slices_cover_batch_and_isolate_oversized_text():
    texts = pa.array(["ab", "cde", "", "a long one", "f"])
    actual = [
        texts[batch_slice].to_pylist()
        for batch_slice in workers.slices(texts, max_bytes=5)
    ]
    assert actual == [["ab", "cde", ""], ["a long one"], ["f"]]


def test_workers_receive_size_limited_batches_of_valid_utf8(spark):
    # The last byte is deliberately invalid UTF-8.
    df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('a', 5000) || X'FF' AS text"
    )
    last_char = workers.map_texts(
        df.text, lambda texts: pa.array([x[-1] for x in texts.tolist()]), "string"
    )
    assert df.select(last_char).distinct().collect() == [("\ufffd",)]
    batch_sizes_df = workers.map_batches(
        df.toDF("unsliced"),
        lambda batch: pa.record_batch({"n": [batch.nbytes]}),
        "n long",
    )
    assert max(values(batch_sizes_df, "n")) < 1.1 * workers.ARROW_BATCH_BYTES


def test_cumulative_sum_and_max(spark):
    arrays = [
        [(7 * i) % 11 - 3 for i in range(size)] for size in (0, 1, 2, 3, 8, 9, 100)
    ]
    df = spark.range(1).select(F.explode(F.lit(arrays)).alias("x"))
    actual = df.select(
        "x", cumulative_sum(df.x), prefix_scan(df.x, F.greatest)
    ).collect()
    assert actual == [
        (x, list(accumulate(x)), list(accumulate(x, max))) for x in arrays
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(100, numPartitions=n), 10) for n in (1, 7)
    )
    assert (
        values(single_partition_df, "id")
        == values(multi_partition_df, "id")
        != list(range(10))
    )


def test_null_and_conflicting_labels_are_dropped(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
    ]
    assert values(
        get_consistent_labels(create_df(spark, "doc_id bigint, label int", rows))
    ) == [(1, 1), (5, 0)]
