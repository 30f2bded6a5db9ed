"""Reading the housing tables with their declared schemas.

A table ``name`` lives at ``<base>/<name>.parquet``: one Parquet file or a
folder of part files. Only the columns an operator uses are read, because
Catalyst prunes the scan's ``ReadSchema`` to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homescope.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its files, in file order.

    A table stored as a folder streams the folder; a single file streams from
    its parent folder filtered to that file name.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return (reader.option("pathGlobFilter", f"{name}.parquet")
                .parquet(base.rstrip("/")))
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base)['listing']``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return stream_table(self.spark, self.base, name, max_files_per_trigger)
