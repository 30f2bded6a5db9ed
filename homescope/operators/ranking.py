"""Ranking operators: average-tie ranks, gapless positions and top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def average_rank(df: DataFrame, partition_by: Sequence[str], value: str,
                 rank_col: str = "rank", count_col: str | None = None) -> DataFrame:
    """Rank rows within each partition, largest value first, ties averaged.

    Tied values get the mean of the 1-based positions they occupy, so
    9, 7, 7, 7, 5, 5 rank 1, 3, 3, 3, 5.5, 5.5 (pandas' default). A null value
    gets a null rank and takes no position. One window pass: ``rank()`` plus
    the size of the row's peer group (a RANGE CURRENT ROW frame).

    ``count_col``, when given, receives the number of non-null values in the
    partition.
    """
    order = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    peers = order.rangeBetween(Window.currentRow, Window.currentRow)
    r = F.rank().over(order) + (F.count(F.lit(1)).over(peers) - 1) / F.lit(2.0)
    out = df.withColumn(rank_col, F.when(F.col(value).isNotNull(), r.cast("double")))
    if count_col:
        whole = Window.partitionBy(*partition_by)
        out = out.withColumn(count_col, F.count(value).over(whole))
    return out


def positions(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
              position_col: str = "position", limit: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each partition; keep the first ``limit``.

    With a limit, Spark inserts a per-partition group limit before the shuffle
    (WindowGroupLimit), so a hot group never ships more than ``limit`` rows
    from any map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    out = df.withColumn(position_col, F.row_number().over(w))
    if limit is not None:
        out = out.where(F.col(position_col) <= limit)
    return out


def metric_range(df: DataFrame, keys: Sequence[str], value: str, lower_pad: float,
                 upper_pad: float) -> DataFrame:
    """Min and max of ``value`` per key with padded chart bounds (min*lower, max*upper).

    Keys whose values are all null are left out.
    """
    v = F.when(~F.isnan(F.col(value)), F.col(value))
    out = df.groupBy(*keys).agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"))
    return (out.where(F.col("min_value").isNotNull())
            .withColumn("lower", F.col("min_value") * F.lit(lower_pad))
            .withColumn("upper", F.col("max_value") * F.lit(upper_pad)))
