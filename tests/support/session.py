"""The test Spark session, with helpers to override its config and inspect query plans."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hoopmart.session import session_builder

# Disable broadcast joins so the library and Spark choose the plans they would for large data.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def create_local_session(temp_dir: Path) -> SparkSession:
    # Test time is dominated by planning small queries, which is faster with only the C1 JIT.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    spark = (
        session_builder("hoopmart tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{java_options} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and return the most rows decoded by any Parquet scan that includes `column`."""
    return max(_iter_plan_metrics(df, "Scan parquet", column, "numOutputRows"))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and return the total rows written by all shuffles that include `column`."""
    return sum(_iter_plan_metrics(df, "Exchange", column, "shuffleRecordsWritten"))


def count_broadcast_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and return the row count of the largest broadcast that includes `column`."""
    return max(
        _iter_plan_metrics(df, "BroadcastExchange", column, "numOutputRows"), default=0
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the final plans of the queries run in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
        )

    plans = []
    last_id = max((e.executionId() for e in list_executions()[-1:]), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_id
    ]


def _iter_plan_metrics(
    df: DataFrame, operator: str, column: str, metric: str
) -> Iterator[int]:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.toArrow()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if (
            node.nodeName().startswith(operator)
            and column in node.schema().fieldNames()
        ):
            yield node.metrics().apply(metric).value()
