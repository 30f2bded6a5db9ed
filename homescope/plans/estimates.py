"""Cheap estimates for monitoring: distinct listings, price quartiles, categories.

These use Spark's mergeable sketches - HyperLogLog for distinct counts
and the Greenwald-Khanna summary behind ``percentile_approx`` - whose
partial states are combined map-side, so a hot ZIP or metro costs one small
sketch per task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.keys import norm_term, strip_space, zip5

# Base-2 logarithm of a full sketch's registers; 14 gives a standard error of 0.8%. A sketch
# only grows to its full 16 KB in ZIPs with thousands of listings.
DISTINCT_LOG_REGISTERS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TOP_CATEGORIES = 20


def approx_distinct_listings_per_zip(listing: DataFrame,
                                     log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct listing ids per ZIP5."""
    rows = listing.select(zip5("zipcode").alias("zipcode"), "listing_id")
    return (rows.where(F.col("zipcode").isNotNull()).groupBy("zipcode")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("listing_id", log_registers)).alias("listings")))


def zip_metros(census: DataFrame) -> DataFrame:
    """ZIP -> metro pairs of the census panel (at most one row per ZIP code)."""
    return census.select("zipcode", "cbsa").distinct()


def approx_metro_price_quantiles(detail: DataFrame, census: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated price quartiles per metro.

    The ZIP -> metro map has one row per ZIP code; adaptive execution
    measures it after its de-duplication and broadcasts it (it is a few MB
    even for every US ZIP), so the detail rows never shuffle by metro; were
    it larger, the planner would fall back to a shuffle join.
    """
    priced = detail.where(F.col("price").isNotNull()).select("zipcode", "price")
    joined = priced.join(zip_metros(census), "zipcode")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = joined.groupBy("cbsa").agg(q.alias("_q"))
    return out.select("cbsa", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def category_mentions(yelp: DataFrame) -> DataFrame:
    """Each distinct food or fun business's category names, once each."""
    biz = yelp.where(norm_term("term").isin("food", "fun")).distinct()
    names = F.array_distinct(F.filter(F.transform(F.split("categories", ","), strip_space),
                                      lambda c: c != ""))
    return biz.select(F.explode(names).alias("category"))


def approx_category_counts(yelp: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    """The most common business categories with their mention counts.

    Counts are exact: the category vocabulary is small, so the map-side
    partial aggregation already reduces each task to one row per name, and
    the top list is taken with a bounded ``TakeOrderedAndProject``.
    """
    counts = category_mentions(yelp).groupBy("category").agg(
        F.count(F.lit(1)).alias("mentions"))
    return counts.orderBy(F.col("mentions").desc(), F.col("category").asc()).limit(top)


# Quantile grid used to place band boundaries (percent steps).
BAND_GRID = [p / 100 for p in range(1, 100)]


def listing_price_bands(detail: DataFrame, census: DataFrame, mapping_metro: DataFrame,
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Each metro's price-band labels beside equal-count boundaries from its asking prices.

    A metro with k price bands gets the k - 1 asking prices that would split
    its listings into k equally large bands (taken from a 1%-step quantile
    sketch per metro), next to its labels in code order, so the dictionary
    can be checked against the market. ``listings`` counts the priced rows.
    """
    bands = (mapping_metro.where(F.col("kind") == "price")
             .groupBy("cbsa").agg(F.array_sort(F.collect_set(F.struct("dummy", "bucket")))
                                  .alias("_b")))
    priced = detail.where(F.col("price").isNotNull()).select("zipcode", "price")
    sketch = (priced.join(zip_metros(census), "zipcode").groupBy("cbsa")
              .agg(F.percentile_approx("price", BAND_GRID, accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("listings")))
    out = bands.join(sketch, "cbsa", "left")
    k = F.size("_b")
    boundaries = F.transform(
        F.sequence(F.lit(1), k - 1),
        lambda i: F.element_at("_q", F.round(i * 100 / k).cast("int")))
    return out.select(
        "cbsa", k.alias("bands"), F.transform("_b", lambda b: b["bucket"]).alias("labels"),
        F.when(F.col("_q").isNotNull() & (k > 1), boundaries).alias("boundaries"),
        F.coalesce("listings", F.lit(0)).alias("listings"))
