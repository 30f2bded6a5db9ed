"""Scoring preference forms and counting submissions as they arrive.

Both streams append one row per submission; readers keep one row per request_id.
A redelivered submission therefore changes nothing, however much later it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homescope.plans.recommend import score_rows, with_metro
from homescope.streaming.start import appended, start_appending

HOUR_MICROS = 3_600_000_000


def newest(rows: DataFrame) -> DataFrame:
    """Per request_id, the row of the latest ``processed_at``."""
    values = [c for c in rows.columns if c not in ("request_id", "processed_at")]
    latest = F.max(F.struct("processed_at", *values))
    return rows.groupBy("request_id").agg(latest.alias("latest")).select("request_id", "latest.*")


def hour_start(ts: Column | str) -> Column:
    """The UTC hour containing a timestamp, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def start_recommend_stream(requests: DataFrame, schools: DataFrame, mapping: DataFrame,
                           mapping_metro: DataFrame, predictions: DataFrame, root: str,
                           available_now: bool = True) -> StreamingQuery:
    """Score requests as they arrive and append the results.

    ``root`` holds the checkpoint and the results; restarting with the same
    root resumes after the last committed batch.
    """
    scored = score_rows(requests, schools, mapping, mapping_metro, predictions)
    return start_appending(scored.withColumn("processed_at", F.current_timestamp()), root,
                           available_now)


def recommend_stream_results(spark: SparkSession, root: str) -> DataFrame:
    """The results table: one row per request_id (request_id, cbsa, status, zipcode)."""
    return newest(appended(spark, root)).select("request_id", "cbsa", "status", "zipcode")


def start_request_volume_stream(requests: DataFrame, schools: DataFrame, root: str,
                                available_now: bool = True) -> StreamingQuery:
    """Append the metro and UTC hour of every submission."""
    placed = with_metro(requests, schools).select(
        "request_id", "cbsa", hour_start("submitted_at").alias("window_start"),
        F.current_timestamp().alias("processed_at"))
    return start_appending(placed, root, available_now)


def request_volume_results(spark: SparkSession, root: str) -> DataFrame:
    """Distinct submissions per metro and UTC hour."""
    return (newest(appended(spark, root)).groupBy("cbsa", "window_start")
            .agg(F.count("*").alias("requests")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the final result of the volume stream.

REQUEST_VOLUME_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests),
     d AS (SELECT cbsatitle AS t, min(cbsa) AS cbsa FROM listings_enriched_final
           WHERE cbsatitle <> '' GROUP BY cbsatitle)
SELECT d.cbsa, date_trunc('hour', timezone('UTC', r.submitted_at)) AS window_start, count(*) AS requests
FROM r LEFT JOIN d ON r.cbsatitle = d.t GROUP BY ALL
"""
