"""Geocoding: address hits by rank, placeholder coordinates, ZIP-centroid fallback."""

import collections

from homescope import jobs
from homescope.functions.keys import zip5
from homescope.plans import places as L
from homescope.sources.tables import Tables


def test_zip_centroid_fallback_covers_every_current_listing(spark, odd_dir):
    t = Tables(spark, odd_dir)
    current = L.current_listings(t["listing"])
    out = L.geocode_listings(current, L.zip_centroids(t["yelp_zc"]))
    assert out.count() == current.count()
    pts = collections.defaultdict(list)
    for r in t["yelp_zc"].select(zip5("zipcode").alias("z"), "latitude", "longitude").collect():
        if r.z and r.latitude is not None and r.longitude is not None and r.latitude != 0:
            pts[r.z].append((r.latitude, r.longitude))
    for r in out.collect():
        if r.zipcode in pts:
            lat = sum(p[0] for p in pts[r.zipcode]) / len(pts[r.zipcode])
            assert abs(r.latitude - lat) < 1e-9 and r.precision == "zip"
        else:
            assert r.latitude is None and r.precision is None


def test_job_uses_the_geocoder_for_known_addresses(spark, odd_dir):
    t = Tables(spark, odd_dir)
    found = jobs.geocode_listings(spark, odd_dir)
    assert found.count() == L.current_listings(t["listing"]).count()
    known = L.best_geocodes(t["geocodes"]).withColumnRenamed("latitude", "expected")
    hits = found.join(known.select("address", "expected"), "address")
    assert hits.count() > 0
    assert hits.where("precision != 'address' or latitude != expected").count() == 0


def test_address_hits_win_over_centroids(spark):
    # Made-up listings, businesses and geocoder hits.
    current = spark.createDataFrame(
        [(1, "1 Elm St", "Town", "GA", "00101"), (2, "2 Oak St", "Town", "GA", "00101"),
         (3, "3 Ash St", "Town", "GA", "00102")],
        "listing_id long, streetAddress string, city string, state string, zipcode string")
    centroids = spark.createDataFrame([("00101", 33.0, -84.0)],
                                      "zipcode string, latitude double, longitude double")
    geocodes = spark.createDataFrame(
        [("1 Elm St, Town, GA, 00101", 1, 33.5, -84.5), ("1 Elm St, Town, GA, 00101", 0, 33.4, -84.4),
         ("2 Oak St, Town, GA, 00101", 0, 0.0, -84.2)],
        "address string, hit_rank int, lat double, lon double")
    got = {r.listing_id: (r.latitude, r.longitude, r.precision)
           for r in L.geocode_listings(current, centroids, geocodes).collect()}
    assert got == {1: (33.4, -84.4, "address"), 2: (33.0, -84.0, "zip"), 3: (None, None, None)}
