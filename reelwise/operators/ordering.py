"""Ranking and running totals that avoid moving an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.scratch import materialize

Order = Sequence[Column | str]


def top(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank` as the first column. Each task emits only its local top `n`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based `rank` after the grouping columns.

    Spark also applies the `row_number` limit before the shuffle, so each task sends at most
    `n` rows even for a skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= n
    )


def with_running_total(
    df: DataFrame, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the global running total of `value`, including the current row. `order_by` must have no ties.

    The rows are range partitioned. Each partition computes its own running total, offset by the
    total of all preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_id", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("range_id").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = F.get(F.lit(list(offsets)), "range_id")
    window = (
        Window.partitionBy("range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(output_col, offset + F.sum(value).over(window)).drop(
        "range_id"
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number. `order_by` must have no ties."""
    return with_running_total(df, order_by, F.lit(1), output_col)
