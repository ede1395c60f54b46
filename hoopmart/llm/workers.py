"""Helpers for running NumPy and Arrow code on executors over size-bounded slices of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hoopmart.operators.lineage import create_scratch_dir
from hoopmart.sources.filesystem import Folder

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 2**20
ARCHIVE_NAME = "hoopmart-modules.zip"

# Each task holds several off-heap copies of its Arrow batch, and Spark's default limit is 64 MB.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000

Batches = Iterator[pa.RecordBatch]


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF that returns one value of SQL type `return_type` per text.

    Null texts are passed to `func` as empty strings.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = (func(texts[row_slice]) for row_slice in slices(texts, slice_bytes))
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return F.arrow_udf(apply, spark_type)(_sanitize_text(text))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df`.

    If there is a `text` column, batches are split into slices of about `SLICE_BYTES` of text (an
    oversized text gets its own slice), and null texts are passed as empty strings.
    """
    return map_partitions(df, partial(map, func), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_batches`, but `func` receives all batches of a partition and may aggregate them."""
    prepare_workers(df.sparkSession)
    has_text = "text" in df.columns
    if has_text:
        df = df.withColumn("text", _sanitize_text(F.col("text")))

    def split_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            for row_slice in (
                slices(batch["text"], slice_bytes) if has_text else [slice(None)]
            ):
                yield batch[row_slice]

    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` each. An oversized text gets its own slice."""
    byte_offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64, include_initial=True
    )
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size, unless already configured."""
    _ship_library(spark.sparkContext.applicationId)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def _sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


@cache
def _ship_library(application_id: str) -> None:
    """Zip and distribute the library once per application so that Python workers can import it."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # Imported from an archive, which `--py-files` has already sent to the executors.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, create_scratch_dir(spark, "modules"))
    folder.create(ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / ARCHIVE_NAME)
