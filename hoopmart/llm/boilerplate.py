"""Remove boilerplate lines, such as menus and footers, that recur across a host's documents.

Counts and joins use line hashes only. Documents are shuffled at most once, to join them to their
list of lines to remove, and that shuffle includes only the columns used downstream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.arrays import let
from hoopmart.llm.rows import document_key, unique_column_name
from hoopmart.operators.lineage import Scratch, materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents that lose too much text.

    A line is removed if it appears in more than `max_documents` of a host's documents, or in more
    than both `max_share` and `safe_documents` of them. A document is flagged as depleted if more
    than `max_removed_share` of its alphanumeric characters are removed.
    """

    max_documents: int = 100
    max_share: float = 0.02
    safe_documents: int = 5
    max_removed_share: float = 0.5


def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text`, keeping every row. Reads `doc_id`, `text` and `host`.

    Sets `n_removed_lines` and `depleted`, and passes other columns through. Lines are compared by
    their lowercased alphanumeric characters, with all digits treated as equal; lines with no such
    characters are never removed. Duplicate rows count as one document, and null is treated as a
    separate host. Null or empty text is left unchanged and is not flagged as depleted.
    """
    join_key = F.struct(
        document_key(documents).alias("key"), _host_hash(documents[host]).alias("host")
    )
    removals = _find_lines_to_remove(
        documents.select(join_key.alias("document"), "text"), limits
    )
    key_column, removal_column = (
        unique_column_name(documents, base_name)
        for base_name in ("document", "removal")
    )
    removal = F.col(removal_column)
    # Project the join key first. Joining on the expression would always shuffle the text too.
    joined = documents.withColumn(key_column, join_key).join(
        removals.select(F.struct("*").alias(removal_column)),
        F.col(key_column) == removal.document,
        "left",
    )
    cleaned_text = let(
        F.split("text", "\n"),
        lambda lines: _join_lines_excluding(lines, removal.numbers),
    )
    return joined.withColumns(
        {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(cleaned_text),
            "n_removed_lines": F.coalesce(F.array_size(removal.numbers), F.lit(0)).cast(
                "long"
            ),
            "depleted": F.coalesce(removal.depleted, F.lit(False)),
        }
    ).drop(key_column, removal_column)


def _join_lines_excluding(lines: Column, excluded_indices: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), excluded_indices
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")


def _host_hash(host: Column) -> Column:
    return F.xxhash64(host, host.isNull())


def _find_lines_to_remove(texts: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return the line `numbers` to remove and a `depleted` flag per `document` with boilerplate."""
    char_count = F.expr("aggregate(lines, 0L, (total, line) -> total + line.chars)")
    hashed = texts.select("document", _hash_lines(F.col("text")).alias("lines"))
    with Scratch(texts.sparkSession) as scratch:
        hashed = scratch.write(hashed.withColumn("all_chars", char_count))
        exploded = hashed.selectExpr(
            "document", "all_chars", "posexplode(lines) AS (number, line)"
        )
        lines = exploded.filter("line.chars > 0").selectExpr(
            "document",
            "all_chars",
            "number",
            "line.chars",
            "(document.host, line.hash) AS line",
        )
        frequent_lines = scratch.write(
            _find_frequent_lines(lines, hashed.select("document"), limits)
        )
        # Duplicate rows produce duplicate lines, so deduplicate them with `collect_set`.
        removals = (
            lines.join(frequent_lines, "line", "left_semi")
            .groupBy("document", "all_chars")
            .agg(F.expr("collect_set((number, chars)) AS lines"))
            .withColumn(
                "depleted", char_count > limits.max_removed_share * F.col("all_chars")
            )
        )
        return materialize(
            removals.selectExpr("document", "lines.number AS numbers", "depleted")
        )


def _hash_lines(text: Column) -> Column:
    """Return the `hash` and length (`chars`) of each normalized line."""
    alphanumeric_text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", "")
    return F.transform(
        F.split(F.regexp_replace(alphanumeric_text, "[1-9]", "0"), "\n"),
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"), F.length(line).alias("chars")
        ),
    )


def _find_frequent_lines(
    lines: DataFrame, documents: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    line_frequencies = lines.groupBy("line").agg(
        F.count_distinct("document").alias("holders")
    )
    host_sizes = documents.groupBy("document.host").agg(
        F.count_distinct("document").alias("size")
    )
    document_frequency = F.col("holders")
    candidates = line_frequencies.filter(
        document_frequency > min(limits.safe_documents, limits.max_documents)
    )
    return (
        candidates.join(host_sizes, F.expr("line.host <=> host"))
        .filter(
            (document_frequency > limits.max_documents)
            | (document_frequency > limits.max_share * F.col("size"))
        )
        .select("line")
    )
