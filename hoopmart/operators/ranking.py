"""Top-k, row numbering and rolling means that avoid processing an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import derive

# For k up to this threshold, Spark limits each group to its top k on the map side before shuffling.
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def ascending(*columns: str) -> list[Column]:
    """Return a sort order with each column ascending, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending_by(column: str, *tiebreakers: str) -> list[Column]:
    """Return a sort order with `column` descending, then `tiebreakers` ascending, all nulls last."""
    return [F.desc_nulls_last(column), *ascending(*tiebreakers)]


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first k rows per group, with the `by` columns and a 1-based `place` first."""
    if not by:
        df = df.orderBy(*order).limit(k)
    if k <= int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("place", F.row_number().over(window))
        return _reorder_rank_columns(by, ranked.filter(F.col("place") <= k))
    return rank_all(df, by, order).filter(F.col("place") <= k)


def rank_all(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rank rows like `top_k`, but keep every row."""
    return _reorder_rank_columns(by, number_rows(df, by, order, "place"))


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], output_column: str
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, but for groups of any size.

    A global sort range-partitions the table evenly, regardless of group boundaries. Rows are
    numbered within their partition and offset by a running total of the partition counts.
    Partition bounds are sampled, so the sorted rows are materialized before being read twice.
    Rows that tie on all of `order` land in one partition, so it should be a total ordering.
    """
    sorted_df = materialize(
        derive(
            df.orderBy(*by, *order),
            _slice="spark_partition_id()",
            _position="monotonically_increasing_id()",
        )
    )
    grouped = sorted_df.withColumn("_group", F.struct(*by) if by else F.lit(0))
    partition_stats = aggregate_by(
        grouped, ["_group", "_slice"], size="count(*)", last="max(_position)"
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "_slice",
        "sum(size) OVER (PARTITION BY _group ORDER BY _slice) - last AS _shift",
    )
    with_offsets = grouped.join(offsets, ["_group", "_slice"])
    return with_offsets.select(
        *df.columns, F.expr("_position + _shift").alias(output_column)
    )


def rolling_means(
    df: DataFrame,
    by: Sequence[str],
    row_number_column: str,
    means: Mapping[str, str],
    window_size: int,
    chunk_size: int = 10_000,
) -> DataFrame:
    """Add rolling means over each row and up to `window_size - 1` preceding rows.

    `means` maps output names to input columns. `row_number_column` must number each group's rows
    from 1 without gaps, as `number_rows` does. Large groups are split into chunks processed by
    separate tasks, each with a copy of the preceding rows that its windows need.
    """
    row_chunk = f"({row_number_column} - 1) DIV {chunk_size}"
    last_overlapping_chunk = (
        f"({row_number_column} - 1 + {window_size - 1}) DIV {chunk_size}"
    )
    chunked = derive(
        df, _chunk=f"explode(sequence({row_chunk}, {last_overlapping_chunk}))"
    )
    window = (
        Window.partitionBy(*by, "_chunk")
        .orderBy(row_number_column)
        .rowsBetween(1 - window_size, 0)
    )
    averaged = derive(
        chunked, **{name: F.avg(column).over(window) for name, column in means.items()}
    )
    return averaged.filter(f"_chunk = {row_chunk}").drop("_chunk")


def _reorder_rank_columns(by: Sequence[str], ranked: DataFrame) -> DataFrame:
    other_columns = f"* EXCEPT ({', '.join([*by, 'place'])})"
    return ranked.selectExpr(*by, "int(place) AS place", other_columns)
