"""Materialize intermediate results in the shared checkpoint directory, which survives executor loss.

Writing a table truncates lineage like `DataFrame.checkpoint`, but the result is compressed,
supports column pruning and has accurate size statistics. A checkpoint inherits its plan's size
estimate, which leads to poor broadcast decisions and grows without bound in iterative joins.

Every scratch table has an owner. A computation keeps its temporary tables in its own `Scratch`.
Tables that back a returned DataFrame belong to the caller's `scratch_scope`, or to the application
if no scope is active.
"""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hoopmart.sources.filesystem import Folder, TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "HOOPMART_LOCAL_SCRATCH"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured on a cluster.

    In local mode, fall back to `HOOPMART_LOCAL_SCRATCH` and then to the SQL warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_dir(spark), f"hoopmart-{purpose}").path


def is_scratch_path(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is in a directory from `create_scratch_dir`, and so is deleted on exit."""
    shared_dir_pattern = re.escape(
        Folder(spark, get_shared_dir(spark)).uri().rstrip("/")
    )
    return bool(
        re.match(
            rf"{shared_dir_pattern}/hoopmart-\w+-[0-9a-f]{{32}}(/|$)",
            Folder(spark, path).uri(),
        )
    )


class Scratch:
    """Context manager that tracks the temporary tables it writes and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        for table_df in list(self._folders):
            self.release(table_df)

    def write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Write `df` to a temporary Parquet table and read it back, then release `replacing`."""
        temp_dir = TemporaryFolder(
            self._spark, get_shared_dir(self._spark), "hoopmart-table"
        )
        if partition_by is None:
            df.write.parquet(temp_dir / "rows")
        else:
            rebalanced_df = df.hint("rebalance", partition_by)
            rebalanced_df.write.partitionBy(partition_by).parquet(temp_dir / "rows")
        table_df = df.sparkSession.read.schema(df.schema).parquet(temp_dir / "rows")
        self._folders[table_df] = temp_dir
        if replacing is not None:
            self.release(replacing)
        return table_df

    def release(self, table_df: DataFrame) -> None:
        """Delete a table returned by `write`. It must not be read afterwards."""
        self._folders.pop(table_df).remove()


_scratch_scope: ContextVar[Scratch | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables of all queries built inside the `with` block when it exits."""
    with Scratch(spark) as scratch:
        token = _scratch_scope.set(scratch)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def get_caller_scratch(spark: SparkSession) -> Scratch:
    """Return the `Scratch` for tables backing a returned DataFrame.

    Only the caller's scope may close it.
    """
    return _scratch_scope.get() or Scratch(spark)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write `df` to a temporary table that is kept until the caller's scope exits."""
    return get_caller_scratch(df.sparkSession).write(df, partition_by)
