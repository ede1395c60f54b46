"""Recommended Spark configuration for the library."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Lets tables that are co-partitioned by game be joined on game and player without a shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # AQE splits skewed keys, such as a team that plays in every league. Forcing the optimization
    # costs an extra shuffle where a later stage would have reused the skewed partitioning.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **COPARTITIONED_JOIN_CONF,
    # Basic and advanced box scores join 1:1; a hash join beats sort-merge if the partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The JVM does not JIT-compile larger methods, so very wide stages run faster when split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh generates several hundred classes, many of them identical; compile each only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Timestamps stored as microseconds get Parquet statistics, so filters on them skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of teams, so it is kept on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A Python task holds several copies of its Arrow batch outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "hoopmart") -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF`. The cluster sets master, memory and shuffle partitions."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


@contextmanager
def under_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield `rows` with session-level `settings` applied, for evaluation inside the `with` block.

    If the caller's session has different settings, the DataFrame is rebound to a cloned session.
    The caller's other threads are unaffected, but observations registered before the block do not
    receive metrics.
    """
    spark = rows.sparkSession
    view_name = f"hoopmart_rows_{uuid.uuid4().hex}"
    if all(spark.conf.get(key) == value for key, value in settings.items()):
        yield rows
        return
    isolated_session = spark.newSession()
    initial_conf = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items() - initial_conf.items():
        if key not in initial_conf or isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
