"""The file source and exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopmart.sources.schemas import SOURCE_SCHEMAS
from hoopmart.sources.store import Store

# A static lookup table, or a function that loads its latest version.
Lookup = DataFrame | Callable[[], DataFrame]


def resolve_lookup(lookup: Lookup) -> DataFrame:
    """Return the lookup DataFrame to use for one micro-batch."""
    return lookup if isinstance(lookup, DataFrame) else lookup()


def read_feed(
    spark: SparkSession, name: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using a source table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def start_batch_writer(
    stream_df: DataFrame,
    destination: str,
    apply_batch: Callable[[DataFrame, Store], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to `destination` and publishes it as a release.

    The query stops after processing all available data, unless `trigger_interval` is set to an
    interval such as "5 minutes".

    Each release records its batch ID to make writes idempotent. If the job stops between publishing
    and Spark's own commit, Spark replays the batch, and the ID prevents it from being reapplied.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(stream_df.sparkSession, destination)
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"The tables and the checkpoint at {destination} are out of step"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be computed so stateful operators restore their state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Jobs scan a batch several times. Partitions lost with an executor are reread from source.
        batch_df.persist()
        try:
            apply_batch(batch_df, store)
        finally:
            batch_df.unpersist()
        store.notes["batch_id"] = batch_id
        store.publish()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{destination}/checkpoint")
        .trigger(**trigger)
        .start()
    )
