"""Declared schemas of the twelve housing tables.

Tables are read with these schemas instead of inferring them, so a file with
a drifted column type fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

GRID_CODE_COLUMNS = [
    "majority_income_dummy", "majority_education_dummy", "hometype_dummy",
    "family_type_dummy", "bedroom_bucket_dummy", "sqft_buckets_dummy",
    "yearbuilt_buckets_dummy", "overall_education_score_dummy",
    "centrality_index_dummy", "price_dummy", "median_age_dummy",
]

SCHEMAS: dict[str, StructType] = {
    "mapping": _schema(("type", S), ("dummy", I), ("bucket", S)),
    "mapping_metro": _schema(("kind", S), ("cbsa", I), ("dummy", I), ("bucket", S)),
    "predictions": _schema(("cbsa", I), *[(c, I) for c in GRID_CODE_COLUMNS], ("pred", S)),
    "requests": _schema(
        ("request_id", L), ("submitted_at", T), ("cbsatitle", S), ("income", S),
        ("education", S), ("home_type", S), ("family", S), ("bedroom", S), ("sqft", S),
        ("year_built", S), ("school", S), ("centrality", S), ("price", S), ("age", S)),
    "census_final": _schema(
        ("zipcode", S), ("cbsa", I), ("years", I), ("unemployment_rate_final", D),
        ("total_population_final", L), ("mean_travel_time_to_work_minutes_final", D),
        ("mean_household_income_dollars_final", D),
        ("percent_population_work_from_home_final", D),
        ("percent_family_households_final", D), ("median_age_final", D)),
    "census_final_2020": _schema(
        ("zipcode", S), ("cbsa", I), ("percent_family_households_final", D),
        ("median_age_final", D), ("majority_industry_final", S),
        ("unemployment_rate_final", D), ("mean_travel_time_to_work_minutes_final", D),
        ("mean_household_income_dollars_final", D)),
    "accessibility_enriched": _schema(
        ("zipcode", S), ("nat_walk_ind", D), ("traffic_dens_ind", D)),
    "price_census": _schema(
        ("zipcode", S), ("cbsa", I), ("year", I), ("hpi", D), ("change", D)),
    "listing": _schema(
        ("listing_id", L), ("source", S), ("scraped_at", T), ("streetAddress", S),
        ("city", S), ("state", S), ("zipcode", S), ("hometype_cd", S), ("sqft", D),
        ("bedrooms", D), ("bathrooms", D), ("yearbuilt", I)),
    "zipcode_level_listing_detail": _schema(
        ("zipcode", S), ("bedrooms_final", D), ("bathrooms_final", D),
        ("year_built_final", I), ("SqFt_final", D), ("price", D)),
    "listings_enriched_final": _schema(
        ("zipcode", S), ("cbsa", I), ("cbsatitle", S), ("elemntary_rating_final", D),
        ("middle_rating_final", D), ("high_rating_final", D)),
    "yelp_zc": _schema(
        ("zipcode", S), ("term", S), ("name", S), ("rating", D), ("review_count", L),
        ("categories", S), ("latitude", D), ("longitude", D)),
}

TABLE_NAMES = list(SCHEMAS)

# What a geocoder answered for listing addresses; derived from ``listing``, so not a raw table.
SCHEMAS["geocodes"] = _schema(("address", S), ("hit_rank", I), ("lat", D), ("lon", D))

# Tables whose rows are keyed by a ZIP column named ``zipcode``.
ZIP_KEYED_TABLES = [
    "census_final", "census_final_2020", "accessibility_enriched", "price_census",
    "listing", "zipcode_level_listing_detail", "listings_enriched_final", "yelp_zc",
]
