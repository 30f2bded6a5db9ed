"""The current-listings table and daily arrivals, maintained from the listing feed.

Both streams append what they need of each feed row; readers reduce the rows to
one per listing_id. Late and repeated rows change nothing that a batch job over
the whole feed would not, however the feed is split or ordered. Feed files are
never rewritten: a correction arrives as a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homescope.plans.places import LISTING_COLUMNS, current_listings
from homescope.streaming.start import appended, start_appending

DAY_MICROS = 86_400_000_000


def start_current_listings_stream(listing: DataFrame, root: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Append every scraped version of every listing."""
    return start_appending(listing.select(*LISTING_COLUMNS), root, available_now)


def current_listings_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing_id: its newest scrape, with its number of versions."""
    return current_listings(appended(spark, root))


def start_listing_arrivals_stream(listing: DataFrame, root: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Append when and where each listing was seen."""
    return start_appending(listing.select("listing_id", "scraped_at", "source"), root, available_now)


def listing_arrivals_results(spark: SparkSession, root: str) -> DataFrame:
    """New listings per UTC day and source of their earliest scrape (smallest source on a tie)."""
    first = (appended(spark, root).groupBy("listing_id")
             .agg(F.min(F.struct("scraped_at", "source")).alias("first")))
    day = F.date_from_unix_date(
        F.expr(f"unix_micros(first.scraped_at) div {DAY_MICROS}").cast("int"))
    return (first.select(day.alias("day"), F.col("first.source").alias("source"))
            .groupBy("day", "source").agg(F.count(F.lit(1)).alias("new_listings")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the final result of the arrivals stream.

LISTING_ARRIVALS_DAILY_SQL = """
WITH f AS (SELECT listing_id, min((scraped_at, source)) AS first FROM listing GROUP BY listing_id)
SELECT CAST(timezone('UTC', first[1]) AS DATE) AS day, first[2] AS source, count(*) AS new_listings
FROM f GROUP BY ALL
"""
