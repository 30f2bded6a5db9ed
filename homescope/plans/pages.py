"""The complete page of every ZIP that can be recommended, as one nested record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.plans.places import SAMPLE_COLUMNS

BUSINESS_COLUMNS = ["name", "rating", "review_count", "categories", "latitude", "longitude"]


def _gathered(rows: DataFrame, name: str, order: list[str], columns: list[str]) -> DataFrame:
    """(zipcode, array of the rows' ``columns`` in the given order)."""
    listed = F.array_sort(F.collect_list(F.struct(F.struct(*order).alias("at"), F.struct(*columns).alias("row"))))
    return rows.groupBy("zipcode").agg(listed["row"].alias(name))


def zip_pages(predictions: DataFrame, profiles: DataFrame, scorecard: DataFrame, ranks: DataFrame,
              prices: DataFrame, homes: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per ZIP that ``predictions`` names, with all that its page shows.

    ``homes`` are sampled listings with ``lat`` and ``lon``, ``businesses`` the
    top places per ZIP and term. A ZIP that a table lacks gets an empty array, and
    no ZIP is lost. Every array is short: its table is already cut to a few rows
    per ZIP, or has one row per metric and year.
    """
    pages = predictions.where(F.col("pred").isNotNull()).select(F.col("pred").alias("zipcode")).distinct()
    parts = [
        _gathered(scorecard, "scorecard", ["metric"], ["metric", "value", "metro_value", "delta", "polarity"]),
        _gathered(ranks, "ranks", ["metric", "years"], ["metric", "years", "value", "rank", "out_of", "caption"]),
        _gathered(prices, "prices", ["years"], ["years", "hpi", "change"]),
        _gathered(homes, "homes", ["position"], ["listing_id", *SAMPLE_COLUMNS, "lat", "lon"]),
        *[_gathered(businesses.where(F.col("term") == term), term, ["position"], BUSINESS_COLUMNS)
          for term in ("food", "fun")],
    ]
    pages = pages.join(profiles.select("zipcode", F.col("val_ind").alias("industry")), "zipcode", "left")
    for part in parts:
        pages = pages.join(part, "zipcode", "left")

    def never_null(name: str) -> Column:
        return F.coalesce(name, F.array().cast(pages.schema[name].dataType)).alias(name)

    return pages.select("zipcode", "industry", *[never_null(p.columns[1]) for p in parts])
