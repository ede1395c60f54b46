"""A fake database that runs a JDBC source's queries with Spark SQL."""

from functools import reduce

from pyspark.sql import DataFrame

from hoopmart.sources.origins import DatabaseOrigin


class FakeDatabase(DatabaseOrigin):
    """Serves tables from a separate Spark session and records the predicates of each read."""

    def __init__(
        self, tables: dict[str, DataFrame], dialect: str = "postgresql", **options
    ):
        spark = next(iter(tables.values())).sparkSession
        # Placeholder URL; no connection is ever opened.
        super().__init__(spark, f"jdbc:{dialect}://db.invalid/league", **options)
        self.session, self.reads = spark.newSession(), {}
        for name, df in tables.items():
            self.session.createDataFrame(df.toArrow()).createTempView(name)

    def slices(self, table: str) -> list[DataFrame]:
        """Return one DataFrame per JDBC partition of the table's most recent read."""
        table_df = self.session.sql(f"SELECT * FROM {table}")
        return [
            table_df.filter(predicate) for predicate in self.reads[table] or ["true"]
        ]

    def _load(self, table: str, predicates: list[str] | None) -> DataFrame:
        self.reads[table] = predicates
        return self.spark.createDataFrame(
            reduce(DataFrame.union, self.slices(table)).toArrow()
        )
