"""Whole ZIP pages, places near homes, misspelt addresses and comparable prices."""

import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from homescope import jobs
from homescope.plans import nearby as B
from homescope.plans import places as L
from homescope.sources.tables import Tables
from tests.oracle import assert_same

QUERIES = [("businesses_near_homes", B.BUSINESSES_NEAR_HOMES_SQL), ("comparable_prices", B.COMPARABLE_PRICES_SQL)]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[n for n, _ in QUERIES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, source), sql, source)


def test_pages_hold_every_row_of_their_tables(spark, odd_dir):
    pages = jobs.zip_pages(spark, odd_dir).cache()
    zips = Tables(spark, odd_dir)["predictions"].where("pred is not null").select("pred").distinct()
    assert pages.count() == zips.count() == pages.select("zipcode").distinct().count()
    tables = {"scorecard": jobs.zip_scorecard, "ranks": jobs.census_rank_report, "prices": jobs.price_history,
              "homes": jobs.sample_listings, "food": jobs.top_businesses}
    for name, job in tables.items():
        rows = job(spark, odd_dir)
        rows = rows.where("term = 'food'") if name == "food" else rows
        listed = pages.select("zipcode", F.inline(name))
        columns = [c for c in listed.columns if c in rows.columns]
        wanted = rows.join(zips, rows["zipcode"] == zips["pred"], "left_semi").select(columns)
        assert listed.count() == wanted.count() > 0
        assert listed.select(columns).exceptAll(wanted).count() == 0
    assert pages.where("scorecard is null or ranks is null or prices is null or homes is null or fun is null").count() == 0
    order = pages.select(F.transform("ranks", lambda r: F.struct(r.metric, r.years)).alias("r"))
    assert order.where(F.col("r") != F.array_sort("r")).count() == 0


def test_places_across_the_date_line_and_near_a_pole(spark):
    """Made-up homes and places where degrees of longitude mean little."""
    current = spark.createDataFrame([(1, "a", None, None, None), (2, "b", None, None, None), (3, "c", None, None, None)],
                                    "listing_id long, streetAddress string, city string, state string, zipcode string")
    geocodes = spark.createDataFrame([("a", 0, 10.0, 179.999), ("b", 0, 89.999, 0.0), ("b", 1, 1.0, 1.0), ("c", 0, 0.0, 3.0)],
                                     "address string, hit_rank int, lat double, lon double")
    yelp = spark.createDataFrame(
        [(" Food", "x", 10.0, -179.999), ("food", "x", 10.0, -179.999), ("fun", "y", 89.999, 180.0), ("fun", "z", 89.9, 0.0)],
        "term string, name string, latitude double, longitude double")
    got = {r.listing_id: (r.food, r.fun) for r in B.businesses_near_homes(current, geocodes, yelp).collect()}
    assert got == {1: (1, 0), 2: (0, 1), 3: (None, None)}


def test_places_near_the_homes_of_a_crowded_town(spark, monkeypatch):
    """Counts equal plain ones, without a row for each pair of home and place (made-up points)."""
    monkeypatch.setattr(B, "PART_ROWS", 500)
    rng = np.random.default_rng(5)
    home = np.column_stack([rng.normal(33.5, 0.02, 1500), rng.normal(-84.5, 0.02, 1500)]).round(4)
    place = np.column_stack([rng.normal(33.5, 0.02, 4000), rng.normal(-84.5, 0.02, 4000)]).round(6)
    term = rng.choice(["food", "fun"], 4000)
    current = spark.createDataFrame([(i, str(i), None, None, None) for i in range(1500)],
                                    "listing_id long, streetAddress string, city string, state string, zipcode string")
    geocodes = spark.createDataFrame([(str(i), 0, *at) for i, at in enumerate(home.tolist())],
                                     "address string, hit_rank int, lat double, lon double")
    yelp = spark.createDataFrame([(t, str(i), *at) for i, (t, at) in enumerate(zip(term.tolist(), place.tolist()))],
                                 "term string, name string, latitude double, longitude double")
    found = B.businesses_near_homes(current, geocodes, yelp)
    (lat, lon), (lat_b, lon_b) = np.radians(home).T[:, :, None], np.radians(place).T[:, None]
    half = np.sin((lat_b - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat_b) * np.sin((lon_b - lon) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.sqrt(half)) <= 1
    expected = [(i, int((row & (term == "food")).sum()), int((row & (term == "fun")).sum())) for i, row in enumerate(near)]
    assert sorted((r.listing_id, r.food, r.fun) for r in found.collect()) == expected
    assert max(food for _, food, _ in expected) > 100
    assert "ASIN" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_typing_errors_are_found(spark):
    """Made-up addresses with one typing error each, and others that must not match."""
    street = ["12 Juniper Lane", "12 Junipre Lane", "12 Junper Lane", "12 Junipper Lane", "12 Jumiper Lane", "12 JUNIPER  lane",
              "13 Junipre Lane", "12 Jnuipre Lane", "12 Juniper Lann", "12 Oka St"]
    current = spark.createDataFrame([(i, s, "Town", "GA", "00101") for i, s in enumerate(street + street[1:2])],
                                    "listing_id long, streetAddress string, city string, state string, zipcode string")
    geocodes = spark.createDataFrame(
        [("12 Juniper Lane, Town, GA, 00101", 0, 33.5, -84.5), ("12 Oak St, Town, GA, 00101", 0, 33.6, -84.5),
         ("13 Juniper Lane, Town, GA, 00101", 0, 0.0, 0.0)], "address string, hit_rank int, lat double, lon double")
    got = {r.address.split(",")[0]: (r.homes, r.errors, r.lat) for r in B.misspelt_addresses(current, geocodes).collect()}
    assert got == {street[1]: (2, 1, 33.5), street[2]: (1, 1, 33.5), street[3]: (1, 1, 33.5), street[4]: (1, 1, 33.5),
                   street[5]: (1, 0, 33.5), street[6]: (1, None, None), street[7]: (1, None, None),
                   street[8]: (1, None, None), street[9]: (1, None, None)}


def test_exact_addresses_keep_their_match(spark, odd_dir):
    t = Tables(spark, odd_dir)
    unknown = B.located_homes(L.current_listings(t["listing"]), t["geocodes"]).where("lat is null")
    found = jobs.misspelt_addresses(spark, odd_dir)
    assert found.agg(F.sum("homes")).first()[0] == unknown.count()
    assert found.where("matched_address = address").count() == 0


def test_median_prices_of_a_crowded_zip(spark):
    """Counts and medians equal plain ones, without a row for each pair of home and offer."""
    random.seed(3)
    homes = [(i, "00001", random.choice([1.0, 2.0, None]), random.choice([0.0, None, *map(float, range(80, 125))]))
             for i in range(300)]
    offers = [(random.choice(["00001", "1"]), random.choice([1.0, 2.0, None]), float(random.randrange(0, 140)),
               random.choice([None, *map(float, range(9))])) for _ in range(900)]
    found = B.comparable_prices(
        spark.createDataFrame(homes, "listing_id long, zipcode string, bedrooms double, sqft double"),
        spark.createDataFrame(offers, "zipcode string, bedrooms_final double, SqFt_final double, price double"))
    expected = []
    for i, zipcode, bedrooms, sqft in homes:
        prices = [p for z, b, s, p in offers if None not in (p, bedrooms, sqft) and (z, b) == (zipcode, bedrooms)
                  and abs(s - sqft) * 10 <= sqft]
        expected.append((i, zipcode, len(prices), median(prices) if prices else None))
    assert sorted(map(tuple, found.collect())) == expected
    assert "percentile" not in found._jdf.queryExecution().optimizedPlan().toString()
