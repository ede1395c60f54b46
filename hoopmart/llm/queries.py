"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `pages` (page_id, url), `conversations` (conv_id, turn, role, text) and
`embeddings` (vec_id, embedding, label). Supervised queries exclude one fold of the documents from
training and flag it as `held_out`, so that accuracy can be evaluated directly from their
output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm import decontamination, packing, pii, quality, simhash
from hoopmart.llm.boilerplate import remove_frequent_lines
from hoopmart.llm.chat import rotate_perspectives
from hoopmart.llm.language import fit_language_model
from hoopmart.llm.lattice import Vocabulary
from hoopmart.llm.lexical_search import SignatureIndex
from hoopmart.llm.text_statistics import is_short_or_repetitive, text_statistics
from hoopmart.llm.tokenizing import get_tokenizer_path
from hoopmart.llm.toxicity import fit_toxicity
from hoopmart.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from hoopmart.llm.vector_codes import compress_vectors
from hoopmart.operators.generation import inline_table
from hoopmart.operators.lineage import materialize

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at threshold 0.5, and toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        documents, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    scored = documents.select(
        "doc_id", held_out, model.assess(F.col("text")).alias("found")
    )
    predicted = _predict_at_threshold(F.col("found.score"), 0.5)
    return scored.select(
        "doc_id", "held_out", "found.score", predicted, "found.passages"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids")).select(*PIECE_COLUMNS)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans included in the loss."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document text statistics and length, repetition and boilerplate filter results."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    with_stats = documents.withColumn("n", text_statistics(F.col("text")))
    base_failed = is_short_or_repetitive(F.col("n"))
    return remove_frequent_lines(with_stats).select(
        "doc_id",
        "n.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with its probability; `und` for texts without letters."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    vocabulary = Vocabulary.from_rank_file(
        get_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    model = fit_language_model(documents.filter(~held_out), vocabulary)
    predictions = documents.select(
        "doc_id", held_out, model.identify(F.col("text")).alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII spans as `kind:start:end`, with counts and a hash of core kinds."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", pii.find_spans(F.col("text")).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES`, and verdict."""
    rules = inline_table(spark, URL_RULES, "host string, path string, verdict string")
    result = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return result.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score in [0, 1] and whether it meets the 0.7 threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_documents(quality_ranker(spark, data_dir), documents)
    predicted = _predict_at_threshold(F.col("score"), quality.PASS_THRESHOLD)
    return scored.select("doc_id", _in_quality_holdout(), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with up to 10% edits, and report the closest."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(documents, leaks)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group.

    Groups are connected components of fingerprints within a Hamming distance of 4.
    """
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 8-byte hex code, error, label total error, and the codebooks' hash."""
    codebooks, codes = compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    # Materialize so that Spark broadcasts the totals if small, and otherwise splits skewed labels.
    totals = materialize(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return codes.join(totals, codes["label"].eqNullSafe(totals["label"])).select(
        "vec_id",
        F.translate(F.hex("code"), "ABCDEF", "abcdef").alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each benchmark item, with their scores."""
    index = SignatureIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def quality_ranker(spark: SparkSession, data_dir: str) -> quality.Ranker:
    """Fit a ranker on the quality labels in `data_dir`, excluding the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    labels = _load_training_labels(spark, data_dir, "quality", _in_quality_holdout())
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    return quality.fit_ranker(
        documents, quality.preferences_from_labels(matched_labels)
    )


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces ready for packing, with `ids` and checksum `ids_crc32`."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(documents, tokenizer_path, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _in_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predict_at_threshold(score: Column, threshold: float) -> Column:
    return (score >= threshold).cast("int").alias("predicted")
