"""A versioned store of Parquet tables that are published atomically as a release.

    <root>/tables/<table>/load=<id>/[<partition>=<value>/...]    immutable data files
    <root>/releases/<thousands>/<number>.json                    manifest of each table's folders

Every write goes to a new folder, and readers only follow the latest release manifest. A job that
fails partway therefore leaves the last release intact and can safely be rerun, and a reader that
has opened a release keeps a consistent snapshot while the next one is built. This module never
deletes files; `unused_folders` lists the candidates for cleanup.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.functions.expressions import Expression, quoted, to_column
from hoopmart.operators.lineage import scratch_scope
from hoopmart.operators.membership import prune_keys, bloom_semi_join, bloom_anti_join
from hoopmart.operators.projection import derive
from hoopmart.sources.clustering import (
    Clustering,
    choose_bucket_count,
    read_bucketed,
    write_bucketed,
    write_with_concurrent_writers,
    write_unclustered,
    write_sorted,
)
from hoopmart.sources.filesystem import Folder

# Partition columns mapped to SQL expressions. Each is either a low-cardinality column, mapped to
# itself, or a finer-grained derived value such as a month. Rows are rebalanced on derived values,
# so each partition gets a few full-sized files instead of a small file from every task. Derived
# partition columns are hidden from readers.
Partitioning = Mapping[str, str]
UNPARTITIONED: Partitioning = {}

# Partition columns mapped to the values to select, as strings or None.
PartitionFilter = Mapping[str, Collection[str | None]]
ALL_PARTITIONS: PartitionFilter = {}

# Columns with this prefix are stored for building other tables and are hidden from readers.
INTERNAL_PREFIX = "_"

# Metadata key for the bucket count. All tables share it, so they can be joined without a shuffle.
BUCKETS_METADATA_KEY = "buckets"

# Spark's placeholder for null in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Once a partition spans more folders than this, its smaller folders are compacted.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class StoredTable:
    """A table's metadata in a release manifest."""

    columns: list[str]
    schema: dict
    partition_by: dict[str, str]
    folders: list[str]
    sorted_by: str | None = None
    buckets: int = 0

    def only(self, partitions: PartitionFilter) -> "StoredTable":
        """Return a copy pruned to the folders of the given partitions."""
        folders = self.folders
        for column, values in partitions.items():
            folders = [
                folder
                for folder in folders
                if _get_partition_value(folder, column) in values
            ]
        return replace(self, folders=folders)


class UpsertCounts(NamedTuple):
    batch_rows: int
    rows_replaced: int


class Store:
    """The latest release under `root`. Changes are visible only to this object until `publish`."""

    def __init__(self, spark: SparkSession, root: str):
        if root is None or not str(root).strip():
            raise ValueError("The storage location is not set")
        self.spark = spark
        self.root = Folder(spark, root)
        release_dirs = reversed(self.root.find("releases/*"))
        latest_path = next(
            filter(None, (self.root.find_last(f"{d}/*.json") for d in release_dirs)),
            None,
        )
        manifest = json.loads(self.root.read_text(latest_path)) if latest_path else {}
        self.release_number: int = manifest.get("number", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(
        self,
        name: str,
        partitions: PartitionFilter = ALL_PARTITIONS,
        *,
        internal: bool = False,
    ) -> DataFrame:
        """Read a snapshot of a table; later changes do not affect the returned DataFrame.

        Folders outside `partitions` are pruned before listing. `internal` adds internal columns.
        """
        if name not in self:
            raise LookupError(f"{self.root.path} holds no table {name!r}")
        table = self._tables[name].only(partitions)
        return self._scan(name, table if internal else _hide_internal_columns(table))

    def partitions(self, name: str, partition_column: str) -> set[str | None]:
        """Return a partition column's distinct values as strings, without opening any files."""
        return {
            _get_partition_value(folder, partition_column)
            for folder in self._tables[name].folders
        }

    def snapshot(self) -> "Store":
        """Return a copy of the store that is unaffected by later changes to this object."""
        store_copy = copy(self)
        store_copy.notes, store_copy._tables = dict(self.notes), dict(self._tables)
        return store_copy

    def forget(self, *names: str) -> None:
        """Drop tables from the next release. Their files are retained for earlier releases."""
        for name in names:
            self._tables.pop(name, None)

    def forget_partitions(self, name: str, partitions: PartitionFilter) -> None:
        """Drop partitions of a table from the next release, retaining their files."""
        table = self._tables[name]
        dropped = set(table.only(partitions).folders)
        self._tables[name] = replace(
            table, folders=[f for f in table.folders if f not in dropped]
        )

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: Partitioning = UNPARTITIONED,
        clustering: Clustering | None = None,
    ) -> None:
        """Replace a table's contents with `df`. Rows added later use the same layout."""
        self._tables[name] = self._write(
            name, df, self._new_layout(partition_by, clustering)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Partitioning = UNPARTITIONED,
        in_place: bool = False,
    ) -> None:
        """Append rows to a table, creating it if needed. See `upsert` for `in_place`."""
        added = self._write(name, df, self._layout(name, df, partition_by), in_place)
        existing_folders = self._tables[name].folders if name in self else []
        self._tables[name] = self._tidied(
            name, replace(added, folders=existing_folders + added.folders)
        )

    def upsert(
        self,
        name: str,
        batch_df: DataFrame,
        key_columns: Sequence[str],
        partition_by: Partitioning = UNPARTITIONED,
        *,
        within: Expression = "true",
        locate: Callable[[DataFrame], PartitionFilter] | None = None,
        clearing: Expression = "false",
        in_place: bool = False,
    ) -> UpsertCounts:
        """Delete existing rows that match a batch key or `clearing`, then insert the batch.

        The batch is computed once. Matching scans only the keys of existing rows and shuffles few
        of them. Only folders that contain deleted rows are rewritten.

        Callers that know which partitions can hold the rows to delete can prune the rest. `within`
        is a predicate on the partition columns; `locate` derives a filter from the written batch.

        `in_place` writes the batch directly from the tasks that compute it. This avoids a shuffle
        and a sort for very large batches, at the cost of one file per task and partition.
        """
        added = self._write(
            name, batch_df, self._layout(name, batch_df, partition_by), in_place
        )
        existing = self._tables.get(name, replace(added, folders=[]))
        written_df = self._scan(name, added)
        pruned = existing.only(locate(written_df)) if locate else existing
        keys_df = written_df.select(*key_columns)
        batch_rows = keys_df.count()
        should_delete = to_column(clearing).eqNullSafe(True)

        deleted_counts = {}
        if pruned.folders:
            candidates_df = self._scan_with_levels(name, pruned).filter(within)
            remaining_df = candidates_df.filter(~should_delete)
            keys_df, key_count = prune_keys(remaining_df, keys_df, batch_rows)
            matched_df = bloom_semi_join(remaining_df, keys_df, key_count)
            deleted_counts = _count_by_partition(
                existing, matched_df.unionByName(candidates_df.filter(should_delete))
            )
        folders = [
            folder for folder in existing.folders if folder not in deleted_counts
        ] + added.folders
        if deleted_counts:
            affected_df = self._scan(
                name, replace(existing, folders=list(deleted_counts))
            ).filter(~should_delete)
            with scratch_scope(self.spark):
                retained_df = bloom_anti_join(affected_df, keys_df, key_count)
                folders += self._write(name, retained_df, existing, in_place).folders
        self._tables[name] = self._tidied(name, replace(added, folders=folders))
        return UpsertCounts(batch_rows, sum(deleted_counts.values()))

    def compact(self, name: str) -> None:
        """Rewrite a table as a single load, with the same rows and layout."""
        self._tables[name] = self._write(
            name, self.read(name, internal=True), self._tables[name]
        )

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another writer has published in the meantime.

        The conflict check is not a lock: only HDFS also rejects one of two simultaneous writers.
        """
        number = self.release_number + 1
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        manifest = json.dumps({"number": number, "notes": self.notes, "tables": tables})
        self.root.create(
            f"releases/{number // 1000:07d}/{number:010d}.json", manifest.encode()
        )
        self.release_number = number

    def locations(self, name: str) -> list[str]:
        """Return the URIs of a table's Parquet folders, for tools that read files directly."""
        root = self.root.uri()
        return [f"{root}/{folder}" for folder in self._tables[name].folders]

    def statement(self, name: str) -> str:
        """Build a Spark SQL query that reads the table's current snapshot without this library.

        The query has one UNION ALL branch per combination of visible partition column values, so a
        filter on those columns prunes the other branches.
        """
        table = _hide_internal_columns(self._tables[name])
        types = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }

        def build_select(constants: Mapping[str, str]) -> str:
            literals = {
                c: "NULL" if v == NULL_PARTITION else repr(v)
                for c, v in constants.items()
            }
            casts = {
                c: f"CAST({literal} AS {types[c]}) AS "
                for c, literal in literals.items()
            }
            return "SELECT " + ", ".join(
                casts.get(c, "") + quoted(c) for c in table.columns
            )

        root = self.root.uri()
        branches = [
            f"{build_select(dict(partition))} FROM parquet.{quoted(root + '/{' + ','.join(folders) + '}')}"
            for partition, folders in _group_partitions(
                table.columns, table.folders
            ).items()
        ]
        empty_query = (
            f"{build_select(dict.fromkeys(table.columns, NULL_PARTITION))} WHERE false"
        )
        return " UNION ALL ".join(branches) or empty_query

    def unused_folders(self) -> list[str]:
        """List the load folders and partition folders that this release does not reference.

        These may be superseded, orphaned, or not yet published.
        """
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        depths = {
            "/".join(folder.split("/")[:3]): folder.count("/") - 2
            for folder in referenced
        }
        all_folders = []
        for load_dir in self.root.find("tables/*/load=*"):
            all_folders += (
                self.root.find(load_dir + "/*=*" * depths[load_dir])
                if depths.get(load_dir)
                else [load_dir]
            )
        root = self.root.uri()
        return [
            f"{root}/{folder}" for folder in all_folders if folder not in referenced
        ]

    def _tidied(self, name: str, table: StoredTable) -> StoredTable:
        """Compact the smaller folders of each partition that has more than `MAX_FOLDERS`.

        A folder larger than all smaller ones combined is skipped. A row is therefore rewritten only
        when its folder doubles in size, and a partition has at most about log2(size) folders.
        """
        small_folders = []
        for folders in _group_partitions(table.partition_by, table.folders).values():
            if len(folders) > MAX_FOLDERS:
                folder_sizes = sorted(
                    (self.root.size(folder), folder) for folder in folders
                )
                while folder_sizes and 2 * folder_sizes[-1][0] > sum(
                    size for size, _ in folder_sizes
                ):
                    folder_sizes.pop()
                small_folders += [folder for _, folder in folder_sizes]
        if not small_folders:
            return table
        df = self._scan(name, replace(table, folders=small_folders))
        compacted = self._write(name, df, table)
        return replace(
            table,
            folders=sorted(set(table.folders) - set(small_folders)) + compacted.folders,
        )

    def _new_layout(
        self, partition_by: Partitioning, clustering: Clustering | None
    ) -> StoredTable:
        """Create table metadata that specifies only the write layout, with no columns or data."""
        sort_column, is_bucketed = clustering or (None, False)
        if is_bucketed and partition_by:
            raise ValueError("A table has either folders or buckets")
        num_buckets = (
            self.notes.setdefault(BUCKETS_METADATA_KEY, choose_bucket_count(self.spark))
            if is_bucketed
            else 0
        )
        return StoredTable([], {}, dict(partition_by), [], sort_column, num_buckets)

    def _layout(
        self, name: str, df: DataFrame, partition_by: Partitioning
    ) -> StoredTable:
        """Return the layout for adding `df` to a table, checking that their schemas match."""
        if name not in self:
            return self._new_layout(partition_by, None)
        table = self._tables[name]
        stored_schema = StructType.fromJson(table.schema)
        expected_types = {
            column: stored_schema[column].dataType.simpleString()
            for column in table.columns
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"The columns of {name} have changed; it needs a full refresh"
            )
        return table

    def _write(
        self, name: str, df: DataFrame, layout: StoredTable, in_place: bool = False
    ) -> StoredTable:
        load_dir = f"tables/{name}/load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        partition_columns = list(layout.partition_by)
        derived_columns = {
            column: sql for column, sql in layout.partition_by.items() if sql != column
        }
        output_df = derive(df, **derived_columns) if derived_columns else df
        if derived_columns and not in_place:
            output_df = output_df.hint("rebalance", *partition_columns)
        if layout.buckets:
            write_bucketed(
                output_df,
                f"{self.root.uri()}/{load_dir}",
                layout.sorted_by,
                layout.buckets,
            )
        elif layout.sorted_by:
            write_sorted(
                output_df, self.root / load_dir, partition_columns, layout.sorted_by
            )
        elif in_place:
            write_with_concurrent_writers(
                output_df, self.root / load_dir, partition_columns
            )
        else:
            write_unclustered(output_df, self.root / load_dir, partition_columns)
        folders = self.root.find(
            "/".join([load_dir, *(f"{column}=*" for column in partition_columns)])
        )
        # An empty bucketed write creates no files, not even the empty one SQL needs for the schema.
        if layout.buckets and not self.root.find_last(f"{load_dir}/*.parquet"):
            folders = []
        schema = output_df.schema.jsonValue()
        return replace(layout, columns=df.columns, schema=schema, folders=folders)

    def _scan(self, name: str, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            null_columns = (
                F.lit(None).cast(schema[c].dataType).alias(c) for c in table.columns
            )
            return self.spark.range(0).select(*null_columns)
        # Spark can use bucketing only within one folder; `compact` merges several back into one.
        if table.buckets and len(table.folders) == 1:
            path = f"{self.root.uri()}/{table.folders[0]}"
            df = read_bucketed(self.spark, path, schema, table.sorted_by, table.buckets)
        else:
            df = self._scan_with_levels(name, table)
        return df.selectExpr(*map(quoted, table.columns))

    def _scan_with_levels(self, name: str, table: StoredTable) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        reader = reader.option("basePath", self.root / f"tables/{name}")
        return reader.parquet(*(self.root / folder for folder in table.folders))


def _hide_internal_columns(table: StoredTable) -> StoredTable:
    return replace(
        table, columns=[c for c in table.columns if not c.startswith(INTERNAL_PREFIX)]
    )


def _count_by_partition(table: StoredTable, df: DataFrame) -> dict[str, int]:
    """Count the rows of `df` per folder. `df` must include `load` and the partition columns."""
    partition_columns = ["load", *table.partition_by]
    values_sql = ", ".join(
        f"coalesce(string({column}), '{NULL_PARTITION}')"
        for column in partition_columns
    )
    counts = (
        df.groupBy(partition_columns)
        .count()
        .selectExpr(f"array({values_sql})", "count")
        .collect()
    )
    folder_by_partition = {
        tuple(_parse_partition_path(folder).values()): folder
        for folder in table.folders
    }
    return {folder_by_partition[tuple(partition)]: count for partition, count in counts}


def _group_partitions(
    columns: Collection[str], folders: list[str]
) -> dict[tuple, list[str]]:
    """Group folders by their (partition column, value) pairs, considering only `columns`."""
    groups = defaultdict(list)
    for folder in folders:
        groups[
            tuple(
                item
                for item in _parse_partition_path(folder).items()
                if item[0] in columns
            )
        ].append(folder)
    return groups


def _get_partition_value(folder: str, partition_column: str) -> str | None:
    value = _parse_partition_path(folder)[partition_column]
    return None if value == NULL_PARTITION else value


def _parse_partition_path(folder: str) -> dict[str, str]:
    parts = (part.partition("=") for part in folder.split("/") if "=" in part)
    return {column: unquote(value) for column, _, value in parts}
