"""Read-only data sources for raw tables: a directory of files or a relational database."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.operators.lineage import Scratch
from hoopmart.sources.filesystem import Folder
from hoopmart.sources.schemas import (
    AUDIT_TIMESTAMP_COLUMNS,
    LOOKUP_SCHEMAS,
    SOURCE_COLUMN_NAMES,
    RAW_SCHEMAS,
)
from hoopmart.sources.splits import Splitter
from hoopmart.sources.store import Store

# RFC 4180 CSV as exported by spreadsheets: a header, doubled quotes, multiline quoted values,
# and LF or CRLF line endings. A malformed record fails the load instead of being read as nulls.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}

# The split column and tiebreaker column used to partition a table's JDBC read.
SPLIT_COLUMNS = {"player_shot_charts": ("id", "player_id")}
DEFAULT_SPLIT_COLUMNS = ("created_at", "game_id")

# Databases interpret timestamps as local time, which is ambiguous for an hour when DST ends.
CLOCK_SKEW_MARGIN = timedelta(hours=1)

# Dialects that treat a backslash in a string literal as an escape character.
BACKSLASH_ESCAPE_DIALECTS = ("mysql", "mariadb")

# JDBC options for a read-only session, keyed by the dialect in the URL.
READ_ONLY_OPTIONS = {
    "postgresql": {"readOnly": "true", "readOnlyMode": "always"},
    "mysql": {"sessionInitStatement": "SET SESSION TRANSACTION READ ONLY"},
    "mariadb": {"sessionInitStatement": "SET SESSION TRANSACTION READ ONLY"},
}


class Origin(Protocol):
    """Interface for reading a raw table with its declared schema."""

    def read(self, name: str) -> DataFrame: ...


class FileSource:
    """Read tables from a directory of `<table>.parquet`; lookups may use `<table>.csv` instead.

    Spark reads a declared column that is missing from the Parquet files as null. `verify` raises an
    error instead, at the cost of reading one file footer, so no job publishes from such a table.
    """

    def __init__(self, spark: SparkSession, path: str, verify: bool = False):
        self.spark = spark
        self.root = Folder(spark, path)
        self._verify = verify

    def read(self, name: str) -> DataFrame:
        if name in LOOKUP_SCHEMAS and self.root.exists(f"{name}.csv"):
            return self._read_csv(self.root / f"{name}.csv", RAW_SCHEMAS[name])
        return self._read_parquet(self.root / f"{name}.parquet", RAW_SCHEMAS[name])

    def _read_parquet(self, path: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(path)
        if self._verify:
            file_columns = {
                column.lower() for column in self.spark.read.parquet(path).columns
            }
            if missing := [
                column for column in df.columns if column not in file_columns
            ]:
                raise ValueError(f"{path} lacks the columns {missing}")
        return df

    def _read_csv(self, path: str, schema: str) -> DataFrame:
        """Read a CSV, matching columns by header name to allow reordered or extra columns."""
        target_schema = StructType.fromDDL(schema)
        header = self.spark.read.csv(path, **CSV_OPTIONS).columns
        types = {
            _resolve_source_column(field.name, header): field.dataType
            for field in target_schema
        }
        file_schema = StructType()
        for column in header:
            file_schema.add(column, types.get(column, "string"))
        return _conform_to_schema(
            self.spark.read.csv(path, file_schema, **CSV_OPTIONS), target_schema
        )


class DatabaseOrigin:
    """Read tables over JDBC, using read-only sessions where the database supports them.

    Each table is read in balanced partitions over up to `connections` parallel connections. These
    do not share a snapshot; `plans.synchronization` still produces consistent copies. Jobs read one
    table at a time, so `connections` is also the limit per job. `properties` are passed to Spark's
    JDBC source, for example `user` and `password`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        namespace: str | None = None,
        connections: int = 16,
    ):
        self.spark = spark
        self._url, self._dialect = url, url.split(":")[1]
        read_only_options = READ_ONLY_OPTIONS.get(self._dialect, {})
        self._options = {
            "fetchsize": "10000",
            **read_only_options,
            **(properties or {}),
        }
        self._prefix = f"{namespace}." if namespace else ""
        self._connections = connections

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._prefix + name)

    def read_touched(
        self, name: str, group_column: str, since: datetime, until: datetime
    ) -> DataFrame:
        """Read all rows of each group with a row created, updated or deleted in the time window.

        The window is widened by `CLOCK_SKEW_MARGIN`. The filter is pushed down to the database, so
        no other rows are transferred. Null keys form their own group.
        """
        table = self._prefix + name
        start = self._literal(since - CLOCK_SKEW_MARGIN)
        end = self._literal(until + CLOCK_SKEW_MARGIN)
        in_window = " OR ".join(
            f"{column} BETWEEN {start} AND {end}" for column in AUDIT_TIMESTAMP_COLUMNS
        )
        changed_keys_sql = f"SELECT {group_column} FROM {table} WHERE ({in_window})"
        key_filter = f"{group_column} IN ({changed_keys_sql})"
        null_key_filter = f"{group_column} IS NULL AND EXISTS ({changed_keys_sql} AND {group_column} IS NULL)"
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM {table} WHERE {c}" for c in (key_filter, null_key_filter)
        )
        return self._read(name, f"({union_sql}) touched")

    def _read(self, name: str, table: str) -> DataFrame:
        predicates = None
        if name not in LOOKUP_SCHEMAS:
            split_columns = SPLIT_COLUMNS.get(name, DEFAULT_SPLIT_COLUMNS)
            splitter = Splitter(self._ask, self._literal, table, *split_columns)
            predicates = splitter.predicates(self._connections)
        return _conform_to_schema(
            self._load(table, predicates), StructType.fromDDL(RAW_SCHEMAS[name])
        )

    def _ask(self, query: str) -> list[tuple]:
        return self._load(f"({query}) answer", None).collect()

    def _load(self, table: str, predicates: list[str] | None) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    def _literal(self, value: object) -> str:
        if isinstance(value, datetime):
            local_time = value.astimezone() if value.tzinfo else value
            return f"'{local_time.replace(tzinfo=None).isoformat(' ', 'microseconds')}'"
        if not isinstance(value, str):
            return str(value)
        escaped = (
            value.replace("\\", "\\\\")
            if self._dialect in BACKSLASH_ESCAPE_DIALECTS
            else value
        )
        return "'" + escaped.replace("'", "''") + "'"


def open_source(spark: SparkSession, source: Origin | str | None) -> Origin:
    """Return the data source for a `jdbc:` URL, or for a directory of files or published tables.

    Fails fast if no source is given.
    """
    if source is None or not str(source).strip():
        raise ValueError("The origin is not set: give a folder or a jdbc: URL")
    if hasattr(source, "read"):
        return source
    if str(source).startswith("jdbc:"):
        return DatabaseOrigin(spark, source)
    store = Store(spark, source)
    return store if store.release_number else FileSource(spark, source, verify=True)


def open_latest_release(spark: SparkSession, warehouse: str) -> Store:
    """Open the latest release of a warehouse, raising `LookupError` if there is none."""
    store = Store(spark, warehouse)
    if not store.release_number:
        raise LookupError(f"{store.root.path} holds no published warehouse")
    return store


def open_destination(
    spark: SparkSession, root: str, sources: Iterable[Origin | None]
) -> Store:
    """Open a job's output store, checking that it does not share a location with any source."""
    destination = Store(spark, root)
    source_folders = [
        source.root for source in sources if isinstance(source, FileSource | Store)
    ]
    if destination.root.uri() in {folder.uri() for folder in source_folders}:
        raise ValueError(
            "The origin is only read, so the job's output needs a folder of its own"
        )
    return destination


def get_read_dependencies(sources: Mapping[str, Origin]) -> dict[str, list[str]]:
    """Make each JDBC table depend on the previous one, so that they are read sequentially."""
    jdbc_tables = [
        name for name, source in sources.items() if isinstance(source, DatabaseOrigin)
    ]
    return {current: [previous] for previous, current in pairwise(jdbc_tables)}


def read_snapshot(source: Origin, name: str, scratch: Scratch) -> DataFrame:
    """Read a table for repeated scans, materializing JDBC tables so they are fetched only once."""
    df = source.read(name)
    return scratch.write(df) if isinstance(source, DatabaseOrigin) else df


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *(
            F.col(_resolve_source_column(field.name, df.columns))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def _resolve_source_column(declared_name: str, source_columns: list[str]) -> str:
    columns_by_lowercase = {column.lower(): column for column in source_columns}
    for candidate in (declared_name, SOURCE_COLUMN_NAMES.get(declared_name)):
        if candidate in columns_by_lowercase:
            return columns_by_lowercase[candidate]
    raise ValueError(
        f"The origin has no column {declared_name!r}, only {source_columns}"
    )
