"""Streams that append their rows to a Parquet table.

Spark's file sink records which files each micro-batch committed, so a batch
replayed after a restart is neither lost nor doubled, and readers ignore files of
an unfinished batch. Streams keep no state: readers reduce the table to one row
per key, which makes repeated and late rows harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_appending(rows: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append ``rows`` to the table under ``root``, where the checkpoint lies too.

    ``available_now`` ends the stream when its feed is read to the end.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", f"{root}/rows").option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def appended(spark: SparkSession, root: str) -> DataFrame:
    """All rows that the stream under ``root`` has committed."""
    return spark.read.parquet(f"{root}/rows")
