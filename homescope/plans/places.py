"""Homes and businesses of each ZIP: current listings, samples, top places, maps.

Scraped listings arrive repeatedly: a listing is re-scraped with changed
facts, repeated exactly, or arrives late. The current-listings table keeps
one row per ``listing_id`` - its newest scrape - and is maintained by an
order-independent merge (see ``homescope.operators.latest``), so a batch
applied twice or out of order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.constants import BUSINESS_TERMS, SAMPLE_LISTINGS, TOP_BUSINESSES
from homescope.functions.keys import strip_space, zip5, zip5_sql
from homescope.functions.text import format_value, full_address
from homescope.operators.latest import reduce_states, to_state
from homescope.operators.ranking import positions
from homescope.plans.profiles import businesses
from homescope.schemas import SCHEMAS

LISTING_COLUMNS = ["listing_id", "source", "scraped_at", "streetAddress", "city", "state",
                   "zipcode", "hometype_cd", "sqft", "bedrooms", "bathrooms", "yearbuilt"]
SAMPLE_COLUMNS = ["streetAddress", "city", "state", "hometype_cd", "sqft", "bedrooms",
                  "bathrooms", "yearbuilt"]


def newest_first() -> list[Column]:
    """Winner order: latest scrape, then smallest source, then smallest address."""
    return [-F.unix_micros("scraped_at"), F.col("source"),
            F.col("streetAddress").isNull(), F.col("streetAddress")]


def listing_states(listing: DataFrame) -> DataFrame:
    """Raw listing rows as single-version states, ZIP normalised to ZIP5."""
    rows = listing.select(*LISTING_COLUMNS).withColumn("zipcode", zip5("zipcode"))
    return to_state(rows, "scraped_at")


def merge_listing_states(states: DataFrame) -> DataFrame:
    """Reduce any union of listing states to one state per listing_id."""
    return reduce_states(states, "listing_id", newest_first(), LISTING_COLUMNS)


def current_from_states(states: DataFrame) -> DataFrame:
    """The current-listings table from reduced states (versions = distinct scrapes)."""
    return states.select(*LISTING_COLUMNS, F.size("versions_seen").cast("long").alias("versions"))


def current_listings(listing: DataFrame) -> DataFrame:
    """One row per listing_id: its newest scrape, with its number of versions."""
    return current_from_states(merge_listing_states(listing_states(listing)))


def sample_listings(current: DataFrame, zipcode: str | None = None,
                    n: int = SAMPLE_LISTINGS) -> DataFrame:
    """Up to n current listings per ZIP (or of one ZIP) in address order, numbered from 1.

    The row_number filter lets Spark cut each ZIP to n rows inside every map
    task before the shuffle, so the hot ZIP ships at most n rows per task.
    """
    rows = current.where(F.col("zipcode").isNotNull())
    if zipcode is not None:
        rows = rows.where(F.col("zipcode") == F.lit(zipcode))
    ranked = positions(rows, ["zipcode"],
                       [F.col("streetAddress").asc_nulls_last(), F.col("listing_id").asc()],
                       limit=n)
    return ranked.select("zipcode", "position", "listing_id", *SAMPLE_COLUMNS)


def top_businesses(yelp: DataFrame, zipcode: str | None = None,
                   terms: tuple[str, ...] = tuple(BUSINESS_TERMS),
                   k: int = TOP_BUSINESSES) -> DataFrame:
    """Each ZIP's (or one ZIP's) best k places per term: rating, then review count."""
    order = [F.col("rating").desc_nulls_last(), F.col("review_count").desc_nulls_last(),
             F.col("name").asc_nulls_last(), F.col("categories").asc_nulls_last(),
             F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()]
    biz = businesses(yelp).where(F.col("term").isin(list(terms)))
    if zipcode is not None:
        biz = biz.where(F.col("zipcode") == F.lit(zipcode))
    ranked = positions(biz, ["zipcode", "term"], order, limit=k)
    return ranked.select("zipcode", "term", "position", "name", "rating", "review_count",
                         "categories", "latitude", "longitude")


def listing_table(sample: DataFrame) -> DataFrame:
    """Listings as the housing tab shows them: display names, whole numbers as text."""
    return sample.select(
        "zipcode", "position", F.col("streetAddress").alias("Street Address"), "city", "state",
        F.col("hometype_cd").alias("Home Type"),
        format_value("sqft", "integer").alias("Sqft"),
        format_value("bedrooms", "integer").alias("Bedroom"),
        format_value("bathrooms", "integer").alias("Bathroom"),
        format_value("yearbuilt", "integer").alias("Year Built"))


def business_table(top: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Businesses as the food and fun tabs show them: no ZIP or coordinates, but ``keys``."""
    return top.select(
        *keys, "position", F.col("term").alias("Yelp Category"), F.col("name").alias("Name"),
        format_value("rating", "integer").alias("Rating"),
        format_value("review_count", "integer").alias("Review Count"),
        F.col("categories").alias("Business Categories"))


def valid_point(lat: str = "latitude", lon: str = "longitude") -> Column:
    """A usable map point: both coordinates known and latitude not the 0 placeholder."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.col(lat) != 0)


def business_map_points(top: DataFrame) -> DataFrame:
    """Map points of the top businesses, without unknown or placeholder coordinates."""
    return top.where(valid_point()).select("zipcode", "term", "position", "latitude",
                                           "longitude")


def zip_centroids(yelp: DataFrame) -> DataFrame:
    """Mean position of each ZIP's businesses with usable coordinates.

    One row per ZIP5 code, so the table stays small however large the
    business table grows.
    """
    pts = (yelp.select(zip5("zipcode").alias("zipcode"), "latitude", "longitude")
           .where(F.col("zipcode").isNotNull() & valid_point()))
    return pts.groupBy("zipcode").agg(F.avg("latitude").alias("latitude"),
                                      F.avg("longitude").alias("longitude"))


def best_geocodes(geocodes: DataFrame) -> DataFrame:
    """Per address, the geocoder hit with the lowest rank; latitude 0 counts as no hit."""
    hits = geocodes.where(valid_point("lat", "lon"))
    best = hits.groupBy("address").agg(
        F.min_by(F.struct("lat", "lon"), F.struct("hit_rank", "lat", "lon")).alias("_h"))
    return best.select("address", F.col("_h.lat").alias("latitude"),
                       F.col("_h.lon").alias("longitude"))


def geocode_listings(current: DataFrame, centroids: DataFrame,
                     geocodes: DataFrame | None = None) -> DataFrame:
    """Coordinates for each current listing's full address.

    An address-level geocoder hit wins when a ``geocodes`` table
    (address, hit_rank, lat, lon) is given; otherwise the listing falls back
    to its ZIP's centroid. ``precision`` says which one was used. The
    centroid table has one row per ZIP code; adaptive execution measures it
    and broadcasts it when small, else shuffle-joins.
    """
    rows = current.select("listing_id", "zipcode",
                          full_address("streetAddress", "city", "state", "zipcode")
                          .alias("address"))
    c = centroids.select(F.col("zipcode").alias("_cz"), F.col("latitude").alias("_clat"),
                         F.col("longitude").alias("_clon"))
    out = rows.join(c, rows["zipcode"] == c["_cz"], "left")
    if geocodes is not None:
        g = best_geocodes(geocodes).select(F.col("address").alias("_ga"),
                                           F.col("latitude").alias("_glat"),
                                           F.col("longitude").alias("_glon"))
        out = out.join(g, out["address"] == g["_ga"], "left")
        lat = F.coalesce("_glat", "_clat")
        lon = F.when(F.col("_glat").isNotNull(), F.col("_glon")).otherwise(F.col("_clon"))
        precision = (F.when(F.col("_glat").isNotNull(), F.lit("address"))
                     .when(F.col("_clat").isNotNull(), F.lit("zip")))
    else:
        lat, lon = F.col("_clat"), F.col("_clon")
        precision = F.when(F.col("_clat").isNotNull(), F.lit("zip"))
    return out.select("listing_id", "address", "zipcode", lat.alias("latitude"),
                      lon.alias("longitude"), precision.alias("precision"))


def zip_listing_supply(current: DataFrame) -> DataFrame:
    """Current listings per ZIP and home type, with median size and mean bedrooms.

    The exact median keeps a value -> count map per group, bounded by the
    distinct sizes in the group rather than its row count.
    """
    rows = current.where(F.col("zipcode").isNotNull()).withColumn(
        "home_type", F.upper(strip_space("hometype_cd")))
    return rows.groupBy("zipcode", "home_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.median("sqft").alias("median_sqft"),
        F.avg("bedrooms").alias("mean_bedrooms"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the operators above with it.

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

LISTING_UPSERT_SQL = f"""
WITH r AS (SELECT listing_id, source, scraped_at, streetAddress, city, state,
                  {zip5_sql('zipcode')} AS zipcode, hometype_cd, sqft, bedrooms, bathrooms,
                  yearbuilt FROM listing),
     v AS (SELECT listing_id, count(DISTINCT scraped_at) AS versions FROM r GROUP BY listing_id),
     w AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC,
                 source, streetAddress NULLS LAST, city NULLS LAST, state NULLS LAST,
                 zipcode NULLS LAST, hometype_cd NULLS LAST, sqft NULLS LAST,
                 bedrooms NULLS LAST, bathrooms NULLS LAST, yearbuilt NULLS LAST) AS rn
           FROM r)
SELECT w.listing_id, source, scraped_at, streetAddress, city, state, zipcode, hometype_cd,
       sqft, bedrooms, bathrooms, yearbuilt, v.versions
FROM w JOIN v ON w.listing_id = v.listing_id WHERE rn = 1
"""

SAMPLE_LISTINGS_SQL = f"""
SELECT zipcode, CAST(position AS INT) AS position, listing_id, streetAddress, city, state,
       hometype_cd, sqft, bedrooms, bathrooms, yearbuilt
FROM (SELECT *, row_number() OVER (PARTITION BY zipcode
                                   ORDER BY streetAddress NULLS LAST, listing_id) AS position
      FROM ({LISTING_UPSERT_SQL}) WHERE zipcode IS NOT NULL)
WHERE position <= {SAMPLE_LISTINGS}
"""

TOP_BUSINESSES_SQL = f"""
SELECT zipcode, term, CAST(position AS INT) AS position, name, rating, review_count,
       categories, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY zipcode, term ORDER BY rating DESC NULLS LAST,
                 review_count DESC NULLS LAST, name NULLS LAST, categories NULLS LAST,
                 latitude NULLS LAST, longitude NULLS LAST) AS position
      FROM (SELECT DISTINCT {zip5_sql('zipcode')} AS zipcode,
                   lower({_STRIP.format(x='term')}) AS term, name, rating, review_count,
                   categories, latitude, longitude FROM yelp_zc)
      WHERE zipcode IS NOT NULL AND term IN ('food', 'fun'))
WHERE position <= {TOP_BUSINESSES}
"""

BUSINESS_MAP_POINTS_SQL = f"""
SELECT zipcode, term, position, latitude, longitude FROM ({TOP_BUSINESSES_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0
"""

ZIP_LISTING_SUPPLY_SQL = f"""
SELECT zipcode, upper({_STRIP.format(x='hometype_cd')}) AS home_type, count(*) AS listings,
       median(sqft) AS median_sqft, avg(bedrooms) AS mean_bedrooms
FROM ({LISTING_UPSERT_SQL}) WHERE zipcode IS NOT NULL GROUP BY ALL
"""
