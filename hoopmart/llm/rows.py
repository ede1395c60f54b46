"""DataFrame helpers for document keys, deterministic sampling and label cleanup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def document_key(documents: DataFrame) -> Column:
    """Build a non-null join key shared only by rows with the same `doc_id` and `text`."""
    id_type = documents.schema["doc_id"].dataType
    key_schema = StructType().add("doc_id", id_type).add("text_hash", "long")
    # Use nullable fields to match a written table. A cast inside a join would add a second shuffle.
    return F.struct(documents["doc_id"], F.xxhash64(documents["text"])).cast(key_schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on `name`, that does not collide with any in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `max_rows` rows with the smallest hashes, independent of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one `doc_id` and binary `label` per document, dropping conflicting documents.

    Null ids and labels other than 0 or 1 are ignored.
    """
    valid = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    bounds = valid.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return bounds.filter("low = high").selectExpr("doc_id", "int(low) AS label")
