"""Sort and bucket Parquet files to enable row group skipping and shuffle-free joins."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.session import COPARTITIONED_JOIN_CONF, under_settings

# Parquet skips whole row groups using min/max statistics, so sorted files use small row groups.
ROW_GROUP_ROWS = 2**17

# Each bucket (about a million rows) is read by one task and sorted in memory for joins.
# `MAX_BUCKETS` is Spark's default limit on the bucket count.
BUCKET_BYTES = 16 * 2**20
MAX_BUCKETS = 100_000

# Maximum bucket count to write without a shuffle. Any more would produce too many small files.
MAX_DIRECT_BUCKETS = 128
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Keys are hex digests, which Zstandard compresses by half and Snappy cannot compress.
COMPRESSION = "zstd"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 64


class Clustering(NamedTuple):
    """File layout: sorted by `column`, and also hash-bucketed by it if `bucketed` is set."""

    column: str
    bucketed: bool = False


def choose_bucket_count(spark: SparkSession, table_bytes: int | None = None) -> int:
    """Return one bucket per shuffle partition, or fewer if the table is known to be small."""
    max_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    if table_bytes is None:
        return max_buckets
    needed_buckets = max(
        math.ceil(table_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    return min(max_buckets, needed_buckets)


def get_bucket_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config that caps input splits at a size one task can sort into buckets."""
    exceeds_bucket_size = spark._jconf.filesMaxPartitionBytes() > BUCKET_BYTES
    return {MAX_PARTITION_BYTES_KEY: str(BUCKET_BYTES)} if exceeds_bucket_size else {}


def write_unclustered(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write Parquet one file at a time per task, sorting only by the partition columns, if any."""
    df.write.partitionBy(*partition_cols).parquet(path, compression=COMPRESSION)


def write_with_concurrent_writers(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write Parquet with one open file per output partition in each task, with no shuffle or sort.

    The write runs inside `under_settings`, so the caller's observations do not receive metrics.
    """
    with under_settings(
        df,
        {
            **COPARTITIONED_JOIN_CONF,
            MAX_CONCURRENT_WRITERS_KEY: str(MAX_CONCURRENT_WRITERS),
        },
    ) as configured_df:
        _create_writer(configured_df).partitionBy(*partition_cols).parquet(path)


def write_sorted(
    df: DataFrame, path: str, partition_cols: Sequence[str], column: str
) -> None:
    """Write Parquet sorted within each task, which avoids a shuffle and keeps hot keys spread out."""
    _create_writer(df.sortWithinPartitions(*partition_cols, column)).partitionBy(
        *partition_cols
    ).parquet(path)


def write_bucketed(df: DataFrame, path: str, column: str, buckets: int) -> None:
    """Write bucketed Parquet without a shuffle, producing one sorted file per task and bucket.

    Above `MAX_DIRECT_BUCKETS`, rows are first rebalanced by bucket, which usually gives one file
    per bucket. A skewed bucket is still written by several tasks.
    """
    if buckets > MAX_DIRECT_BUCKETS:
        bucketed_df = df.withColumn("_bucket", F.pmod(F.hash(column), F.lit(buckets)))
        df = bucketed_df.hint("rebalance", "_bucket").drop("_bucket")
    writer = _create_writer(df)
    with _temporary_table_name(df.sparkSession) as name:
        writer.bucketBy(buckets, column).sortBy(column).saveAsTable(
            name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, column: str, buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed` as a scan that Spark knows is bucketed by `column`."""
    with _temporary_table_name(spark) as name:
        spark.sql(f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION {path!r}""")
        return spark.table(name)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.option("compression", COMPRESSION)
    return writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table does not affect its
    files or any plans that have already resolved it.
    """
    name = f"hoopmart_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
