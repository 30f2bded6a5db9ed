"""House price index (HPI) series: history, ranges, growth and consistency.

``price_census`` holds one row per ZIP and year (it promises no repeated
rows, so no de-duplication shuffle is needed). The stored ``change`` is a
percent and is read, never recomputed from the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.constants import HPI_LOWER_PAD, HPI_UPPER_PAD
from homescope.functions.numeric import nan_to_null, safe_ratio, to_fraction
from homescope.operators.ranking import average_rank, metric_range
from homescope.operators.tiles import tiles
from homescope.session import shared_root

# Largest gap, in percent points, tolerated between a stored and an implied change.
CHANGE_TOLERANCE = 0.01
# Focus ZIPs and series rows in a tile, and pairs of tiles that one task writes out.
FOCUS_TILE, SERIES_TILE, TASK_PAIRS = 256, 2048, 32


def price_history(prices: DataFrame, cbsa: int | None = None) -> DataFrame:
    """(cbsa, zipcode, years, hpi, change as a fraction), optionally of one metro."""
    if cbsa is not None:
        prices = prices.where(F.col("cbsa") == F.lit(cbsa))
    return prices.select("cbsa", "zipcode", F.col("year").alias("years"), "hpi",
                         to_fraction("change").alias("change"))


def hpi_range(prices: DataFrame) -> DataFrame:
    """Each metro's HPI min and max over all ZIPs and years, with chart bounds."""
    out = metric_range(prices, ["cbsa"], "hpi", HPI_LOWER_PAD, HPI_UPPER_PAD)
    return out.select("cbsa", F.col("min_value").alias("min_hpi"),
                      F.col("max_value").alias("max_hpi"), "lower", "upper")


def price_trend_report(history: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each ZIP-year with its metro's padded index range (one row per metro joined)."""
    r = ranges.select("cbsa", F.col("lower").alias("metro_lower"),
                      F.col("upper").alias("metro_upper"))
    return history.join(r, "cbsa", "left").select(
        "cbsa", "zipcode", "years", "hpi", "change", "metro_lower", "metro_upper")


def hpi_series(history: DataFrame) -> DataFrame:
    """One (years, hpi) series per ZIP, ascending by year.

    A series holds at most one element per calendar year, so each group is
    small however large the table grows.
    """
    return history.groupBy("cbsa", "zipcode").agg(
        F.array_sort(F.collect_list(F.struct("years", "hpi"))).alias("series"))


def focus_zips(scored: DataFrame) -> DataFrame:
    """Distinct ZIPs recommended to some request (at most one row per ZIP code)."""
    return scored.where(F.col("status") == "ok").select("zipcode").distinct()


def zip_price_change(history: DataFrame, focus: DataFrame) -> DataFrame:
    """The annual price changes of the focus ZIPs (semi-join, no duplication)."""
    return (history.join(focus, "zipcode", "left_semi")
            .select("zipcode", "years", "change"))


def flag_focus(df: DataFrame, focus_zipcode: str) -> DataFrame:
    """One ZIP's metro peers with the ZIP itself flagged (``is_focus``)."""
    metro = df.where(F.col("zipcode") == F.lit(focus_zipcode)).select("cbsa").distinct()
    return (df.join(metro, "cbsa", "left_semi")
            .withColumn("is_focus", F.col("zipcode") == F.lit(focus_zipcode)))


def recommendation_price_context(history: DataFrame, focus: DataFrame) -> DataFrame:
    """Each focus ZIP with every metro peer's series, the focus ZIP flagged.

    The result holds all pairs within a metro. Pairs of tiles are dealt out
    evenly before they are written out as rows, over as many tasks as their
    number asks for, so no task's share grows with a metro.
    """
    spark = history.sparkSession
    shared_root(spark)
    metro_of = (history.join(focus, "zipcode", "left_semi")
                .select("cbsa", F.col("zipcode").alias("focus_zipcode")).distinct())
    series = history.select("cbsa", F.struct("zipcode", "years", "hpi").alias("peer"))
    pairs = (tiles(metro_of, "cbsa", ["focus_zipcode"], FOCUS_TILE).checkpoint()
             .join(tiles(series, "cbsa", ["peer"], SERIES_TILE).checkpoint(), "cbsa"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs.count() // TASK_PAIRS)
    rows = (pairs.repartition(tasks).withColumn("focus_zipcode", F.explode("focus_zipcode"))
            .select("focus_zipcode", F.inline("peer")))
    return rows.select("focus_zipcode", "zipcode", "years", "hpi",
                         (F.col("zipcode") == F.col("focus_zipcode")).alias("is_focus"))


def recommendation_price_position(history: DataFrame, focus: DataFrame) -> DataFrame:
    """Where each focus ZIP's price index stands in its metro, year by year.

    One row per focus ZIP and year: its index, its rank (1 is the highest, ties
    share the best rank), and the metro's number of indexed ZIPs, lowest, mean
    and highest index. The result grows with the ZIPs, not with their pairs.
    """
    year = Window.partitionBy("cbsa", "years")
    placed = history.select(
        "cbsa", "zipcode", "years", "hpi",
        F.when(F.col("hpi").isNotNull(), F.rank().over(year.orderBy(F.col("hpi").desc_nulls_last())))
        .alias("position"),
        F.count("hpi").over(year).alias("indexed_zips"), F.min("hpi").over(year).alias("lowest"),
        F.avg("hpi").over(year).alias("mean"), F.max("hpi").over(year).alias("highest"))
    return placed.join(focus, "zipcode", "left_semi")


def price_change_consistency(prices: DataFrame) -> DataFrame:
    """Stored changes that disagree with the change implied by consecutive HPIs.

    The previous year comes from a per-ZIP window (at most one row per year),
    so no self-join is needed.
    """
    w = Window.partitionBy("zipcode").orderBy("year")
    prev = prices.select(
        "zipcode", "year", "hpi", "change",
        F.lag("year").over(w).alias("_py"), F.lag("hpi").over(w).alias("_ph"))
    pairs = prev.where((F.col("_py") == F.col("year") - 1)
                       & F.col("hpi").isNotNull() & F.col("_ph").isNotNull())
    implied = F.lit(100.0) * (safe_ratio("hpi", "_ph") - F.lit(1.0))
    out = pairs.select("zipcode", "year", F.col("change").alias("stored"), implied.alias("implied"))
    bad = F.col("stored").isNull() | (F.abs(F.col("stored") - F.col("implied")) > CHANGE_TOLERANCE)
    return out.where(bad)


def zip_price_growth(prices: DataFrame) -> DataFrame:
    """Total and per-year HPI growth from each ZIP's first to last indexed year."""
    rows = prices.where(F.col("hpi").isNotNull())
    g = rows.groupBy("cbsa", "zipcode").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("hpi", "year").alias("first_hpi"), F.max_by("hpi", "year").alias("last_hpi"))
    ratio = safe_ratio("last_hpi", "first_hpi")
    span = F.col("last_year") - F.col("first_year")
    annual = F.when(span != 0, F.pow(ratio, F.lit(1.0) / span) - F.lit(1.0))
    return g.withColumn("growth", ratio - F.lit(1.0)).withColumn("annual", annual)


def metro_hpi_by_year(prices: DataFrame) -> DataFrame:
    """Each metro's mean HPI per year over the ZIPs indexed that year."""
    return (prices.where(F.col("hpi").isNotNull()).groupBy("cbsa", "year")
            .agg(F.count(F.lit(1)).alias("zips"), F.avg("hpi").alias("mean_hpi")))


def price_change_rank(history: DataFrame) -> DataFrame:
    """Average-tie rank of the annual change within (cbsa, years), largest first."""
    clean = history.withColumn("change", nan_to_null("change"))
    out = average_rank(clean, ["cbsa", "years"], "change", count_col="zips")
    return out.select("cbsa", "zipcode", "years", "change", "rank", "zips")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the operators above with it.

PRICE_HISTORY_SQL = """
SELECT DISTINCT cbsa, zipcode, year AS years, hpi, change / 100.0 AS change FROM price_census
"""

HPI_RANGE_SQL = f"""
SELECT cbsa, min(hpi) AS min_hpi, max(hpi) AS max_hpi, min(hpi) * {HPI_LOWER_PAD} AS lower,
       max(hpi) * {HPI_UPPER_PAD} AS upper
FROM price_census WHERE hpi IS NOT NULL GROUP BY cbsa
"""

PRICE_TREND_REPORT_SQL = f"""
SELECT h.cbsa, h.zipcode, h.years, h.hpi, h.change, r.lower AS metro_lower, r.upper AS metro_upper
FROM ({PRICE_HISTORY_SQL}) h LEFT JOIN ({HPI_RANGE_SQL}) r ON h.cbsa = r.cbsa
"""

HPI_SERIES_SQL = f"""
SELECT cbsa, zipcode, list({{'years': years, 'hpi': hpi}} ORDER BY years) AS series
FROM ({PRICE_HISTORY_SQL}) GROUP BY cbsa, zipcode
"""

PRICE_CHANGE_CONSISTENCY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM price_census)
SELECT c.zipcode, c.year, c.change AS stored, 100 * (c.hpi / b.hpi - 1) AS implied
FROM p c JOIN p b ON c.zipcode = b.zipcode AND b.year = c.year - 1
WHERE c.hpi IS NOT NULL AND b.hpi IS NOT NULL
  AND (c.change IS NULL OR abs(c.change - 100 * (c.hpi / b.hpi - 1)) > {CHANGE_TOLERANCE})
"""

ZIP_PRICE_GROWTH_SQL = """
WITH g AS (SELECT cbsa, zipcode, min(year) AS first_year, max(year) AS last_year,
                  arg_min(hpi, year) AS first_hpi, arg_max(hpi, year) AS last_hpi
           FROM (SELECT DISTINCT * FROM price_census) WHERE hpi IS NOT NULL GROUP BY ALL)
SELECT *, last_hpi / first_hpi - 1 AS growth,
       CASE WHEN last_year <> first_year
            THEN pow(last_hpi / first_hpi, 1.0 / (last_year - first_year)) - 1 END AS annual
FROM g
"""

METRO_HPI_BY_YEAR_SQL = """
SELECT cbsa, year, count(*) AS zips, avg(hpi) AS mean_hpi
FROM (SELECT DISTINCT * FROM price_census) WHERE hpi IS NOT NULL GROUP BY cbsa, year
"""

PRICE_CHANGE_RANK_SQL = f"""
SELECT cbsa, zipcode, years, change,
       CASE WHEN change IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY cbsa, years ORDER BY change DESC NULLS LAST) AS DOUBLE)
         + (count(*) OVER (PARTITION BY cbsa, years, change) - 1) / 2.0 END AS rank,
       count(change) OVER (PARTITION BY cbsa, years) AS zips
FROM ({PRICE_HISTORY_SQL})
"""


def _focus_sql(scored_sql: str) -> str:
    return f"(SELECT DISTINCT zipcode FROM ({scored_sql}) WHERE status = 'ok')"


def zip_price_change_sql(scored_sql: str) -> str:
    return f"""
SELECT zipcode, years, change FROM ({PRICE_HISTORY_SQL})
WHERE zipcode IN {_focus_sql(scored_sql)}
"""


def recommendation_price_context_sql(scored_sql: str) -> str:
    return f"""
WITH h AS ({PRICE_HISTORY_SQL}),
     f AS (SELECT DISTINCT zipcode AS focus_zipcode, cbsa FROM h
           WHERE zipcode IN {_focus_sql(scored_sql)})
SELECT f.focus_zipcode, h.zipcode, h.years, h.hpi, h.zipcode = f.focus_zipcode AS is_focus
FROM f JOIN h ON h.cbsa = f.cbsa
"""
