"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory containing the `documents`, `labels` and `benchmark` tables. Every stage except
the last preserves its input columns, including extra ones. Empty input produces empty output.
Texts are never truncated, regardless of length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm import decontamination, packing, pii, quality, queries, simhash
from hoopmart.operators.lineage import Scratch, scratch_scope
from hoopmart.session import session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rank documents using the quality labels in `sf_dir` and drop the low-quality fraction.

    Scores depend only on the text (null is treated as empty), so duplicate rows are either all
    kept or all dropped.
    """
    return quality.drop_weakest(queries.quality_ranker(spark, sf_dir), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the smallest id in each cluster.

    Null ids sort last, and all texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Nulls are preserved."""
    redacted_df = pii.redact_documents(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token `ids` into pieces and assign them positions in 2048-token sequences.

    Null text is treated as empty. Use `packing.assemble_sequences` to combine the pieces into
    padded sequences.
    """
    packed_df = packing.pack_pieces(queries.checksummed_pieces(docs))
    return packed_df.select(*queries.PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage. Once it is written, the stage's input and temporary tables are deleted.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint_df = None
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            with scratch_scope(spark):
                docs = checkpoint_df = scratch.write(
                    stage(spark, docs, sf_dir), replacing=checkpoint_df
                )
        # Packing materializes its pieces first, so the result stays valid after its input is deleted.
        return last_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Convert the documents in a directory to padded training sequences and write them out."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <table>.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument("--pad-id", type=int, default=queries.END_OF_DOCUMENT_ID)
    arguments = parser.parse_args(argv)
    spark = session_builder("corpus pipeline").getOrCreate()
    with scratch_scope(spark):
        pieces_df = run(spark, arguments.folder)
        packing.assemble_sequences(pieces_df, arguments.pad_id).write.parquet(
            arguments.output
        )


if __name__ == "__main__":
    main()
