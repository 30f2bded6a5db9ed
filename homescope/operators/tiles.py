"""Tiles: a group's rows in blocks of bounded size, for comparing all with all.

Some searches have no key to join on beyond a large group such as a metro: the
nearest neighbour may be anywhere in it. The rows are then laid out in tiles,
pairs of tiles are joined, and each pair is compared as two matrices. A task
holds two tiles at a time, and a large group is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiles(df: DataFrame, group: str, columns: list[str], rows: int) -> DataFrame:
    """(group, one array per column) with about ``rows`` rows of ``df`` in each tile.

    The arrays of a tile are in the same order: ascending by ``columns``.
    """
    parts = df.groupBy(group).agg(F.ceil(F.count("*") / rows).alias("_parts"))
    return (df.join(parts, group)
            .groupBy(group, F.pmod(F.xxhash64(*columns), "_parts").alias("_part"))
            .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_tile"))
            .select(group, *[F.col(f"_tile.{c}").alias(c) for c in columns]))
