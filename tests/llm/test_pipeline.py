"""Integration tests for the corpus pipeline stages. All texts and personal data are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hoopmart.llm import queries
from hoopmart.llm.tokenizing import TOKEN_ID_DTYPE, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.league import create_arrow_table, values

EXTRA_COLUMNS_DDL = "lang string, source string, n_chars bigint"
RNG = random.Random(22)
CLEAN_DOCS = {n: generate_text(RNG, 60 + 40 * n) for n in range(40)}
BENCHMARK_ITEM = generate_text(RNG, 30)
JUNK_DOCS = {n: "BUY NOW!!! " * n for n in range(100, 130)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[3],
    201: f"{CLEAN_DOCS[39]} ba",
    202: f"{generate_text(RNG, 200)} {BENCHMARK_ITEM[:50]}x{BENCHMARK_ITEM[51:]}",
    203: f"{generate_text(RNG, 200)} ann@mail.example",
}


def write_corpus(folder, texts: dict) -> str:
    tables = {
        "documents": (
            f"doc_id bigint, text string, {EXTRA_COLUMNS_DDL}",
            list(texts.items()),
        ),
        "labels": (
            "doc_id bigint, quality int",
            [(n, int(n not in JUNK_DOCS)) for n in texts],
        ),
        "benchmark": (
            "item_id bigint, text string",
            [(1, BENCHMARK_ITEM)] if texts else [],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS
    )


def test_packed_token_ids_decode_to_only_clean_documents(spark, folder):
    token_ids_by_doc = {}
    for doc_id, _, chunk in values(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, TOKEN_ID_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        203: INJECTED_DOCS[203].replace("ann@mail.example", "[EMAIL]")
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, folder, name, stage):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, CLEAN_DOCS[5])] * 2, (None, None)]
    docs_df = with_colliding_columns(documents(spark, rows, EXTRA_COLUMNS_DDL))
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert values(result_df, "text").count(CLEAN_DOCS[5]) == (
        1 if "dedup" in name else 2
    )
    assert_colliding_columns_unchanged(result_df)


def test_stages_process_long_texts_without_truncation(spark, folder):
    long_text, other_text = (
        generate_text(random.Random(seed), 150_000) for seed in (37, 38)
    )
    texts = [
        f"{long_text} ann@mail.example",
        f"{long_text} ba",
        f"{other_text} {BENCHMARK_ITEM}",
    ]
    texts.append(CLEAN_DOCS[9] + " BUY NOW!!!" * 100_000)
    docs_df = documents(spark, list(enumerate(texts)))
    results = (stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES)
    high_quality_df, deduplicated_df, decontaminated_df, redacted_df, packed_df = (
        results
    )
    assert values(high_quality_df, "doc_id") == [0, 1, 2]
    assert values(deduplicated_df, "doc_id") == [0, 2, 3]
    assert values(decontaminated_df, "doc_id") == [0, 1, 3]
    assert values(redacted_df.filter("doc_id = 0"), "text") == [f"{long_text} [EMAIL]"]
    token_bytes = b"".join(
        chunk for _, chunk in values(packed_df.filter("doc_id = 1"), "start", "ids")
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    assert (
        tokenizer.decode(np.frombuffer(token_bytes, TOKEN_ID_DTYPE)[:-1].tolist())
        == texts[1]
    )


def test_quality_stage_keeps_unseen_clean_documents(spark, folder):
    rng = random.Random(23)
    clean_rows = [(n, generate_text(rng, 30 + 20 * n)) for n in range(200)]
    docs_df = documents(spark, [*clean_rows, (-1, "BUY NOW!!! " * 110)])
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs_df, folder)
    assert values(filtered_df, "doc_id") == list(range(200))


def test_redaction_recomputes_n_chars(spark, folder):
    docs_df = documents(spark, [(1, "é 10.0.0.1", None, None, 10)], EXTRA_COLUMNS_DDL)
    result_df = corpus_pipeline.redact_personal_data(spark, docs_df, folder)
    assert values(result_df, "text", "n_chars") == [("é [IP]", 6)]


def test_packing_emits_one_chunk_per_edge_case_row(spark, folder):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None)]
    docs_df = with_colliding_columns(documents(spark, rows, EXTRA_COLUMNS_DDL))
    assert corpus_pipeline.pack_sequences(spark, docs_df, folder).count() == len(rows)


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path, {}), str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert sequences_df.isEmpty() and sequences_df.columns == [
        "sequence_id",
        "ids",
        "n_tokens",
        "pieces",
    ]
